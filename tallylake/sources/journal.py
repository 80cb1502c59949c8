"""Log tables that append one entry per run and use tiered compaction to limit partition and file counts."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.session import Transform, unchanged
from tallylake.sources.lakehouse import StagedWrite, Lakehouse


class _Block(NamedTuple):
    """A partition containing `span` consecutive entries, ending at entry `last_no`."""

    span: int
    last_no: int

    def holds(self, entry_no: int) -> bool:
        return self.last_no - self.span < entry_no <= self.last_no


@dataclass(frozen=True)
class Journal:
    """A log table whose entries have any number of rows and are numbered consecutively from 1.

    `number` names the sequence number column, and `name` is a view over the backing table
    `<name>_blocks`. Each new entry gets its own partition. Once `tier_size` partitions have the same
    span, the next append compacts them into one. Both the partition count and the write amplification
    therefore grow logarithmically with the number of entries.

    A compacted block stays hidden until the view is redefined to swap it in for its source blocks, so
    readers see each row exactly once, even in plain SQL or after an interrupted run. The `tier_size`
    of an existing journal must not change.
    """

    lake: Lakehouse
    name: str
    number: str
    tier_size: int = 16

    def __post_init__(self) -> None:
        if self.tier_size < 2:
            raise ValueError("A tier must hold at least two blocks.")

    @property
    def blocks(self) -> str:
        return f"{self.name}_blocks"

    def last_number(self) -> int:
        """Return the latest entry number, even if that entry is empty, or 0 if there are no entries."""
        return max((block.last_no for block in self._blocks()), default=0)

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the entries in the range (`after`, `through`], pruning partitions outside it."""
        entry_no = F.col(self.number)
        last_no = F.col("last_no")
        predicate = (
            F.expr(self._is_shown(_get_last_compacted_entry(self._blocks())))
            & (last_no > after)
            & (entry_no > after)
        )
        if through is not None:
            predicate &= (last_no - F.col("span") < through) & (entry_no <= through)
        return self.lake.read(self.blocks).filter(predicate).drop(*_Block._fields)

    def put(self, entry_no: int, rows: DataFrame) -> None:
        """Stage and publish an entry."""
        self.publish(entry_no, self.draft(entry_no, rows))

    def draft(
        self, entry_no: int, rows: DataFrame, last_step: Transform = unchanged
    ) -> StagedWrite:
        """Stage an entry without making it visible; `last_step` runs in the write tasks."""
        return self.lake.draft(
            self.blocks,
            last_step(rows.withColumn(self.number, F.lit(entry_no).cast("bigint"))),
        )

    def publish(self, entry_no: int, staged: StagedWrite) -> None:
        """Commit a staged write in a single statement, appending the next entry or replacing an existing one."""
        blocks = self._blocks() or self._create(staged.schema)
        last_entry_no = max((block.last_no for block in blocks), default=0)
        if not 1 <= entry_no <= last_entry_no + 1:
            raise ValueError(
                f"Entry {entry_no} can't follow entry {last_entry_no} of {self.name}."
            )
        if (
            entry_no > last_entry_no > _get_last_compacted_entry(blocks)
            and last_entry_no % self.tier_size == 0
        ):
            blocks.append(self._fold(last_entry_no))
        target = next(
            (block for block in self._settle(blocks) if block.holds(entry_no)),
            _Block(1, entry_no),
        )
        if target.span > 1:
            retained_df = self.read(
                target.last_no - target.span, target.last_no
            ).filter(F.col(self.number) != entry_no)
            staged = self._draft_block(retained_df.unionByName(staged.rows))
        self.lake.attach(staged, target._asdict())

    def _blocks(self) -> list[_Block]:
        return [
            _Block(*map(int, values)) for values in self.lake.partitions(self.blocks)
        ]

    def _create(self, schema: StructType) -> list[_Block]:
        self.lake.ensure(
            self.blocks,
            StructType([*schema]).add("span", "long").add("last_no", "long"),
            _Block._fields,
        )
        self._show(0)
        return []

    def _fold(self, last_no: int) -> _Block:
        """Compact entries into the highest-tier block ending at `last_no`, without exposing it in the view yet."""
        span = self.tier_size
        while last_no % (span * self.tier_size) == 0:
            span *= self.tier_size
        block = _Block(span, last_no)
        self.lake.attach(
            self._draft_block(self.read(last_no - span, last_no)), block._asdict()
        )
        return block

    def _draft_block(self, rows: DataFrame) -> StagedWrite:
        """Stage a block as a few large files, sorted by entry number to enable data skipping."""
        return self.lake.draft(
            self.blocks,
            rows.hint("rebalance", self.number).sortWithinPartitions(self.number),
        )

    def _settle(self, blocks: list[_Block]) -> list[_Block]:
        """Swap in the latest compacted block for its source blocks, if still pending, and return the active blocks."""
        superseded = [
            block
            for block in blocks
            if any(
                other.span > block.span and other.holds(block.last_no)
                for other in blocks
            )
        ]
        if superseded:
            self._show(_get_last_compacted_entry(blocks))
            self.lake.detach(
                self.blocks,
                _Block._fields,
                [tuple(map(str, block)) for block in superseded],
            )
        return [block for block in blocks if block not in superseded]

    def _show(self, compacted_through: int) -> None:
        select_sql = (
            f"SELECT * EXCEPT (span, last_no) FROM {self.lake.name(self.blocks)}"
        )
        self.lake.define_view(
            self.name, f"{select_sql} WHERE {self._is_shown(compacted_through)}"
        )

    def _is_shown(self, compacted_through: int) -> str:
        """Build the SQL predicate for visible blocks: committed and not yet compacted into the next tier."""
        parent_last_no = f"last_no + pmod(-last_no, span * {self.tier_size})"
        return f"(span = 1 OR last_no <= {compacted_through}) AND {parent_last_no} > {compacted_through}"


def _get_last_compacted_entry(blocks: list[_Block]) -> int:
    return max((block.last_no for block in blocks if block.span > 1), default=0)
