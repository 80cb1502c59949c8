"""Schema definitions for the source system's exports: three subject areas and three load types."""

from dataclasses import dataclass

from tallylake.sources.tables import AMOUNT_COLUMNS

LOAD_TYPES = ("initial", "daily", "corrections")


@dataclass(frozen=True)
class AddedField:
    """A column added through schema evolution. `path` locates the field in a record when it differs from `name`.

    `data_type` is one of `string`, `boolean`, `array<string>`, `date` or `decimal(18,2)`.
    """

    name: str
    data_type: str = "string"
    path: tuple[str, ...] = ()


@dataclass(frozen=True)
class Area:
    """A subject area: its source and silver key columns, its tables, and its other fields grouped by type.

    `main_amount` is the amount column that reports reconcile. `spellings` holds (field, alias) pairs;
    the alias is used as a fallback when the field is missing or null.
    """

    name: str
    raw_key: str
    key: str
    raw_table: str
    silver_table: str
    texts: tuple[str, ...]
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    main_amount: str | None = None
    added: tuple[AddedField, ...] = ()
    spellings: tuple[tuple[str, str], ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """All field names, excluding the key and the added fields."""
        return (*self.texts, *self.dates, *self.amounts)

    @property
    def json_types(self) -> dict[str, str]:
        """The expected JSON type of each exported field."""
        return dict.fromkeys(
            (self.raw_key, *self.texts, *self.dates), "string"
        ) | dict.fromkeys(self.amounts, "number")


TRANSACTION = Area(
    name="transaction",
    raw_key="id",
    key="transaction_id",
    raw_table="bronze.transaction_raw",
    silver_table="silver.transactions",
    texts=("merchant_id",),
    dates=("activity_date",),
    amounts=AMOUNT_COLUMNS,
    main_amount="settlement_amount",
)
MERCHANT_FEE = Area(
    name="merchant_fee",
    raw_key="fee_id",
    key="fee_id",
    raw_table="bronze.merchant_fee_raw",
    silver_table="silver.merchant_fee",
    texts=("merchant_id",),
    dates=("activity_date",),
    amounts=("fee_amount",),
    main_amount="fee_amount",
)
ENTITY = Area(
    name="entity",
    raw_key="entity_id",
    key="entity_id",
    raw_table="bronze.entity_raw",
    silver_table="silver.entity",
    texts=("merchant_name", "division_name", "industry_category"),
)

AREAS = (TRANSACTION, MERCHANT_FEE, ENTITY)
AREA_NAMES = tuple(area.name for area in AREAS)
