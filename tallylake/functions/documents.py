"""Helpers for parsing schemaless JSON with Spark's variant type.

A variant needs no schema, so schema drift can't fail a load. Native variant numbers would lose trailing
zeros or be converted to floating point, so every number is encoded as a prefixed string that holds its
exact text. The functions here treat those strings as numbers. If the source data contains the sentinel
that starts the prefix, it is escaped on parse and restored on output, so no string is mistaken for a number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import whole_digits
from tallylake.functions.text import translate

# JSON types, keyed by the first three letters of the SQL type that Spark reports for a variant.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}

_SENTINEL = "\x7f"
_MARK, _ESCAPED_SIGNAL = f"{_SENTINEL}#", f"{_SENTINEL}!"
# Matches the sentinel in JSON text, either literal or as an escape sequence whose backslash isn't itself escaped.
_SENTINEL_PATTERN = r"\x7f|(?<!\\)(?:\\\\)*+\\u007[fF]"
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Resumes at the previous match and skips punctuation, keywords and quoted strings to find the next numeric value.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}(?:[,\]}}]|\z))'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Text shorter than this can't exceed the 128 MB variant size limit.
_MAX_SAFE_BYTES = 2**23


def parse_json(text: Column) -> Column:
    """Parse a single JSON value that is already known to be valid, such as a stored payload."""
    return F.try_parse_json(_encode_numbers(text))


def to_json_text(value: Column) -> Column:
    """Serialize a parsed value to JSON, preserving the original text of every number."""
    return _unescape_sentinel(
        F.regexp_replace(F.to_json(value), f'"{_MARK}([^"]*+)"', "$1")
    )


def with_parsed_json(
    rows: DataFrame, text: Column, name: str = "document"
) -> DataFrame:
    """Parse `text` into the column `name`, which is null unless `text` is exactly one valid JSON value."""
    return _with_json_values(rows, text, name, F.lit(False)).withColumn(
        name, F.get(name, 0)
    )


def with_elements(rows: DataFrame, text: Column) -> DataFrame:
    """Add `is_json` (whether `text` is exactly one valid JSON value) and `elements` (see `as_records`).

    Array elements are parsed individually, so an array may far exceed the variant size limit.
    """
    is_array = text.rlike(rf"^{_WHITESPACE_PATTERN}\[")
    values = F.col("elements")
    return _with_json_values(rows, text, "elements", is_array).withColumns(
        {
            "is_json": values.isNotNull(),
            "elements": F.when(is_object(F.get(values, 0)) | is_array, values),
        }
    )


def _with_json_values(
    rows: DataFrame, text: Column, name: str, split_array: Column
) -> DataFrame:
    """Add an array column with the JSON array's elements where `split_array` is true, or else the single parsed value.

    Spark's parser stops after the first value, so `{}{}` would be accepted as `{}`. Appending a
    checksum of the text as the last element verifies that the parser consumed all input. Valid JSON
    with an oversized value fails the job instead of being reported as malformed. The session is
    configured to allow duplicate keys; the last value is kept.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text)
    suffix = F.concat(F.lit(","), checksum.cast("string"), F.lit("]"))
    json_with_checksum = (
        F.when(~split_array, F.concat(F.lit("["), _encode_numbers(text), suffix))
        .when(
            text.rlike(
                rf"^{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
            ),
            F.overlay(suffix, F.lit("["), 1),
        )
        .otherwise(
            F.regexp_replace(
                _encode_numbers(text), F.lit(rf"\]{_WHITESPACE_PATTERN}\z"), suffix
            )
        )
    )

    def verify_and_strip_checksum(values: Column) -> Column:
        checksum_matches = (
            F.try_variant_get(F.try_element_at(values, F.lit(-1)), "$", "bigint")
            == checksum
        )
        is_too_large = (
            values.isNull()
            & (F.octet_length(text) > _MAX_SAFE_BYTES)
            & (F.json_array_length(json_with_checksum) > 0)
        )
        return F.when(
            checksum_matches & (split_array | (F.size(values) == 2)),
            F.slice(values, 1, F.size(values) - 1),
        ).when(
            is_too_large,
            F.raise_error(
                "A single JSON value is too large to hold; send it as several records."
            ),
        )

    # The lambda and generator stop Spark from inlining the parser into every expression and filter that uses it.
    parsed = F.from_json(json_with_checksum, "array<variant>", _STRICT_JSON_OPTIONS)
    return rows.withColumn(
        name, F.explode_outer(F.transform(F.array(parsed), verify_and_strip_checksum))
    )


def _encode_numbers(text: Column) -> Column:
    may_contain_sentinel = text.contains(_SENTINEL) | text.contains(r"\u007")
    escaped = F.when(
        may_contain_sentinel,
        F.regexp_replace(text, _SENTINEL_PATTERN, f"$0{_ESCAPED_SIGNAL[1]}"),
    ).otherwise(text)
    return F.regexp_replace(escaped, _NEXT_NUMBER_PATTERN, f'$1"{_MARK}$2"')


def _unescape_sentinel(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_SIGNAL), F.lit(_SENTINEL))


def _decode_text(value: Column) -> Column:
    return _unescape_sentinel(F.replace(value.try_cast("string"), F.lit(_MARK)))


def json_type(value: Column) -> Column:
    """Return `string`, `number`, `boolean`, `null`, `object` or `array`, or SQL null for an absent value."""
    native_type = translate(F.substring(F.schema_of_variant(value), 1, 3), _JSON_TYPES)
    return F.when(value.try_cast("string").startswith(_MARK), "number").otherwise(
        native_type
    )


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object, without inspecting its contents."""
    return F.try_variant_get(value, "$", "struct<any:variant>").isNotNull()


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_map(value: Column) -> Column:
    """Convert a JSON object to a map keyed by field name. Any other value yields null."""
    return F.transform_keys(
        F.try_variant_get(value, "$", "map<string,variant>"),
        lambda name, _: _unescape_sentinel(name),
    )


def as_records(value: Column) -> Column:
    """Return an array's elements, or wrap an object in a single-element array. Any other value yields null."""
    return F.coalesce(as_array(value), F.when(is_object(value), F.array(value)))


def field(record: Column, name: str) -> Column:
    """Return the top-level field with this exact name, or null if it is absent."""
    return F.try_variant_get(
        record, f'$["{name.replace(_SENTINEL, _ESCAPED_SIGNAL)}"]', "variant"
    )


def coalesce_fields(record: Column, name: str, *fallback_names: str) -> Column:
    """Return the first of the named top-level fields that is present and not null."""
    value = field(record, name)
    return (
        F.when(~is_missing(value), value).otherwise(
            coalesce_fields(record, *fallback_names)
        )
        if fallback_names
        else value
    )


def field_text(record: Column, *names: str) -> Column:
    """Return the result of `coalesce_fields` as text, regardless of JSON type, or null if all fields are missing."""
    return _decode_text(coalesce_fields(record, *names))


def scalar_text(value: Column, types: tuple[str, ...] = ("string", "number")) -> Column:
    """Return a value as text if its JSON type is in `types`, otherwise null."""
    return F.when(json_type(value).isin(*types), _decode_text(value))


def key_text(value: Column) -> Column:
    """Normalize a key to text: strings are unchanged, integers become plain digits, and anything else is null."""
    text = _decode_text(value)
    value_type = json_type(value)
    # The lambda keeps this large, rarely used branch out of the generated code.
    normalized = F.transform(F.array(text), whole_digits)[0]
    digits = F.when(text.rlike(r"^(?:0|-?[1-9]\d*)\z"), text).otherwise(normalized)
    return F.when(value_type == "string", text).when(value_type == "number", digits)


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)
