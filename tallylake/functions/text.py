"""Helpers for normalizing strings and building labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_BASE64_PATTERN = r"^[A-Za-z0-9+/]*+={0,2}\z"


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_token(text: Column) -> Column:
    """Strip and lowercase a token for comparison."""
    return F.lower(strip(text))


def decode_base64(text: Column) -> Column:
    """Decode standard, padded Base64 to UTF-8 text. Invalid input yields null."""
    is_well_formed = (F.length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN)
    return F.when(
        is_well_formed,
        F.try_validate_utf8(F.try_to_binary(text, F.lit("base64")).cast("string")),
    )


def literal_map(mapping: Mapping) -> Column:
    """Build a map column from a small mapping of constants."""
    return F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry])


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up a key in a small mapping of constants, returning null if it isn't found."""
    return F.try_element_at(literal_map(mapping), key)


def merchant_display(name: Column | str, merchant_id: Column | str) -> Column:
    """Build a label like `Corner Shop (M42)`, omitting null parts."""
    return F.concat_ws("", name, F.lit(" ("), merchant_id, F.lit(")"))


def product_id(family: str, product: Column) -> Column:
    """Build an identifier like `Family-Product`, or null if the product is null."""
    return F.concat(F.lit(f"{family}-"), product)


def customer_key(erp_id: Column | str, account: Column | str) -> Column:
    """Return the customer's ERP ID, falling back to the account name."""
    return F.coalesce(erp_id, account)
