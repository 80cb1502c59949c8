"""Read and write web archives (WARC 1.1) as a table of chunks, so tasks need not hold a whole record in memory.

Each chunk row has a `record_id`, a zero-based `chunk_no`, an `is_last` flag, the record's
`warc_header` and `http_header`, and a slice of the payload in `data`. A record with no payload has
one empty chunk. Pages are converted to chunk rows, which round-trip through the archive files.
"""

import io
import itertools
import string
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm import warc_stream
from tallylake.session import materialize, run_concurrently, new_scratch_dir
from tallylake.sources import folders, storage

CHUNK_BYTES = 1 << 16
CHUNK_COLUMNS = (
    "record_id",
    "chunk_no",
    "is_last",
    "warc_header",
    "http_header",
    "data",
)

_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_RECORD_LOCATION_COLUMNS = ("file", "offset", "record_id")
_BATCH_BYTES = 1 << 22
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_page_chunks(
    pages: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build the chunks of one WARC record per page, with the UTF-8 encoded `html` as its payload.

    `pages` has an integer `page_id`, a `url` and `html`; `captured_at` is an ISO 8601 timestamp. Payloads
    of at least `min_revisit_bytes` are deduplicated: the first page by ID (nulls last), then URL, becomes
    a response record. The others become revisit records, which reference it and have no payload.
    Duplicate detection shuffles only digests, not payloads.

    Null HTML is treated as empty, and HTML of any length is chunked. A null URL becomes `about:blank`,
    and whitespace in URLs is percent-encoded. Rows identical in all three columns are deduplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        _target_uri("url").alias("url"),
        payload.alias("payload"),
    )
    records = records.withColumns(
        {"size": F.length("payload"), "content": F.unhex(F.sha2("payload", 256))}
    )
    records = records.withColumn(
        "record_id",
        _deterministic_uuid(F.to_json(F.struct("page_id", "url", "content"))),
    )
    duplicates = materialize(_find_duplicate_records(records, min_revisit_bytes))
    unique_records = records.join(duplicates, "record_id", "left").where(
        ~F.col("repeated").eqNullSafe(True)
    )
    deduplicated_records = records.join(
        duplicates.where("repeated"), "record_id"
    ).dropDuplicates(["record_id"])
    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_records = unique_records.unionByName(deduplicated_records).withColumn(
        "http_header", _format_header("HTTP/1.1 200 OK", http_fields)
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _hex_to_base32(F.sha1("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original"),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("http_header")
        + F.when(is_revisit, 0).otherwise(F.col("size").cast("long")),
    }
    warc_records = http_records.select(
        "record_id",
        _format_header("WARC/1.1", warc_fields).alias("warc_header"),
        F.col("http_header").cast("binary"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    last_chunk_no = F.floor(F.greatest(F.length("payload") - 1, F.lit(0)) / chunk_bytes)
    data = F.substring(
        "payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    chunks = warc_records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    return chunks.withColumns(
        {"is_last": F.col("chunk_no") == last_chunk_no, "data": data}
    ).select(*CHUNK_COLUMNS)


def write_archives(
    chunks: DataFrame, output_dir: str, in_order: bool = False, level: int = 6
) -> None:
    """Write chunks to a new directory as `.warc.gz` files, one per task, with one gzip member per record.

    Set `in_order` to skip the shuffle for chunks straight from `build_page_chunks` or `read_chunks`,
    filtered or not. A record with a missing chunk fails the job. Spark's own writer writes and commits
    the output, so any file system it supports works, and task retries leave no duplicate files.
    """
    spark = chunks.sparkSession
    chunks = chunks.select(*CHUNK_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    segments = chunks.mapInArrow(
        partial(_pack_batches, level=level), "data binary"
    ).select(F.col("data").cast("string"))
    segments.write.options(lineSep="\0", compression="none", maxRecordsPerFile=0).text(
        output_dir
    )
    part_files = [
        f"{output_dir}/{name}"
        for name in folders.children(spark, output_dir)
        if name.endswith(".txt")
    ]
    renames = [
        partial(
            folders.move_if_absent, spark, path, f"{path.removesuffix('.txt')}.warc.gz"
        )
        for path in part_files
    ]
    run_concurrently(spark, *renames)


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory as chunks, with their `file` and record `offset`.

    `payload_bytes` and `payload_digest` (base32 SHA-1) are cumulative, so the last chunk's values cover
    the whole record. If they don't match the header, `problem` is set. Corrupt data produces a row with
    only `file`, `offset` and `problem`. Reading then stops for an uncompressed file. For a gzipped file it
    resumes at the next valid member, which may belong to an archive nested in the corrupt payload.

    Tasks stream the files. On a file system that only Spark can access, a task loads the raw file into
    memory, which limits it to 2 GB, but still decodes it chunk by chunk.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(input_dir).select("path", "content")
    if storage.is_reachable(folders.qualify_path(spark, input_dir)):
        files = files.withColumn("content", F.lit(None).cast("binary"))
    return files.mapInArrow(
        partial(_unpack_batches, chunk_bytes=chunk_bytes),
        from_arrow_schema(_READ_SCHEMA),
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Build an index with the location and metadata of each complete record in the output of `read_chunks`.

    Persist the index once; `fetch_chunks` can then read any subset of records without scanning the archives.
    """
    header_columns = [
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
    ]
    payload_columns = ["payload_bytes", "payload_digest", "problem"]
    return chunks.where("is_last").select(
        *_RECORD_LOCATION_COLUMNS, *header_columns, *payload_columns
    )


def fetch_chunks(
    index: DataFrame, chunk_bytes: int = CHUNK_BYTES, range_bytes: int = 1 << 24
) -> DataFrame:
    """Fetch the records listed in `index` by `file`, `offset` and `record_id`, in the format of `read_chunks`.

    Tasks seek directly to each record, and large files are split across tasks in ranges of `range_bytes`.
    Index rows are deduplicated, and those without a file or offset are skipped. A record that is not at
    its offset, or is incomplete, ends with a row containing only these three columns and a `problem`.
    """
    locations = (
        index.where(F.col("file").isNotNull() & (F.col("offset") >= 0))
        .select(*_RECORD_LOCATION_COLUMNS)
        .distinct()
    )
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = locations.repartition(
        num_partitions, "file", F.floor(F.col("offset") / range_bytes)
    ).sortWithinPartitions(*_RECORD_LOCATION_COLUMNS)
    return partitioned.mapInArrow(
        partial(_fetch_batches, chunk_bytes=chunk_bytes),
        from_arrow_schema(_READ_SCHEMA),
    )


def header_field(name: str) -> Column:
    """Extract a field from a chunk's `warc_header`, or null if it is absent."""
    return F.nullif(
        F.regexp_extract("warc_header", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per complete response or revisit record in the output of `read_chunks`.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`,
    `record_id` and `problem`. A revisit takes its size and digest from the original response, whose
    page ID is in `refers_to`. If that response is missing, these are null and `problem` is set.
    """
    records = materialize(
        chunks.where("is_last").select(
            header_field("Page-ID").try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            header_field("WARC-Type").alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            header_field("WARC-Target-URI").alias("url"),
            "record_id",
            "problem",
            header_field("WARC-Refers-To").alias("original"),
        )
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payload_columns = ["payload_bytes", "payload_digest", "problem"]
    originals = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    referenced_originals = originals.join(
        revisits.select("original").distinct(), "original", "left_semi"
    )
    # Materialize so Spark can broadcast the originals if they are small, or else split skewed join keys.
    originals = materialize(referenced_originals.dropDuplicates(["original"]))
    resolved_revisits = revisits.drop("refers_to", *payload_columns).join(
        originals, "original", "left"
    )
    problem = F.when(
        F.col("payload_bytes").isNull(), "The revisited record is missing."
    ).otherwise(F.col("problem"))
    return responses.unionByName(resolved_revisits.withColumn("problem", problem)).drop(
        "original"
    )


def archive_pages(
    pages: DataFrame,
    captured_at: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Archive pages to a new directory, by default in shared scratch space, and list the captures read back from it."""
    output_dir = output_dir or new_scratch_dir(pages.sparkSession)
    write_archives(
        build_page_chunks(pages, captured_at, min_revisit_bytes, chunk_bytes),
        output_dir,
        in_order=True,
    )
    return list_captures(read_chunks(pages.sparkSession, output_dir, chunk_bytes))


def _find_duplicate_records(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find records that have duplicate input rows (`repeated`) or the same payload as an `original` record."""
    pages = records.groupBy("record_id", "page_id", "url", "content", "size").agg(
        (F.count("*") > 1).alias("repeated")
    )
    pages = materialize(pages)
    first_record_id = F.min_by(
        "record_id", F.struct(F.col("page_id").isNull(), "page_id", "url")
    ).alias("first")
    payloads = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_record_id, F.count("*").alias("n"))
    )
    duplicate_payloads = materialize(payloads.where(F.col("n") > 1))
    flagged_pages = pages.join(duplicate_payloads, "content", "left").withColumn(
        "original", F.nullif("first", "record_id")
    )
    return flagged_pages.where(
        F.col("repeated") | F.col("original").isNotNull()
    ).select("record_id", "repeated", "original")


def _target_uri(url_column: str) -> Column:
    uri = F.coalesce(url_column, F.lit("about:blank"))
    for char in string.whitespace:
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _deterministic_uuid(name: Column) -> Column:
    """Derive a version 8 UUID from the SHA-256 of `name`, so record IDs are stable across reruns."""
    return F.regexp_replace(
        F.sha2(name, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, mapping every 10 hex digits to 8 characters."""
    groups = F.regexp_extract_all(sha1, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _pack_batches(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for start in range(0, len(batch), 64)
        for row in batch.slice(start, 64).to_pylist()
    )
    segments = warc_stream.split_at_zero_bytes(warc_stream.pack_records(chunks, level))
    return _to_record_batches(
        ({"data": segment} for segment in segments), pa.schema({"data": pa.binary()})
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with io.BufferedReader(_open_archive(path, content), 1 << 20) as file:
                chunks = warc_stream.unpack_records(
                    file, chunk_bytes, is_gzipped=path.endswith(".gz")
                )
                yield from _to_record_batches(
                    ({"file": path} | chunk for chunk in chunks), _READ_SCHEMA
                )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, locations in itertools.groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        with io.BufferedReader(_open_archive(path, pa.NA)) as file:
            read_record = partial(warc_stream.unpack_record, file, chunk_bytes)
            chunks = (
                location | chunk
                for location in locations
                for chunk in read_record(location["offset"], location["record_id"])
            )
            yield from _to_record_batches(chunks, _READ_SCHEMA)


def _open_archive(path: str, content: pa.Scalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, fs_path = storage.resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (bytes, str))
        )
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
