"""Parsing and arithmetic for monetary amounts. Amounts are exact decimals; only ratios are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
RATE = "decimal(18,6)"
CONVERTED = "decimal(38,8)"

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
# Matches zero with any exponent, or a number whose negative exponent is so large that it must round to zero cents.
_VANISHING = (
    r"[+-]?(?:0+\.?0*|\.0+)[eE][+-]?\d+"
    rf"|(?=[+-]?\d{{0,990}}[.eE]){_DECIMAL}[eE]-0*[1-9]\d{{3,}}"
    rf"|(?=[+-]?\d{{0,9999990}}[.eE]){_DECIMAL}[eE]-0*[1-9]\d{{7,}}"
)
_EXPORTED_NUMBER = rf"^ *(?:{_DECIMAL}(?:[eE][+-]?0*\d{{1,9}})?|{_VANISHING}) *\z"
_PLAIN_NUMBER = r"^-?\d+(?:\.\d+)?\z"
_PARTS = r"^ *[+-]?(\d*)\.?(\d*)[eE]?([+-]?\d*)"

# Cap zero padding so that a huge exponent can't expand a short input into gigabytes.
_MOST_IMPLIED_ZEROS = 4096


def parse_amount(text: Column) -> Column:
    """Parse an exported amount, rounding half away from zero to cents.

    Surrounding spaces and an exponent are allowed. Other formats, such as `1,000.00` or `$5`,
    and values that overflow yield null.
    """
    # Spark's cast rejects zero with a large positive exponent, and is very slow on large negative exponents.
    normalized = F.regexp_replace(text, rf"^(?=[^eE]*+[eE]) *(?:{_VANISHING}) *\z", "0")
    # Fast path: for text with only these characters the cast rejects invalid numbers itself, so most values skip the regex.
    is_plain = F.ltrim(text, F.lit(".0123456789-")) == ""
    return (
        F.when(is_plain, text)
        .when(text.rlike(_EXPORTED_NUMBER), normalized)
        .try_cast(MONEY)
    )


def whole_digits(number: Column) -> Column:
    """Expand a number such as `1.0` or `-12e3` to plain digits; null if it is fractional or needs too much zero padding."""
    digits, exponent = _significand_and_exponent(number)
    sign = F.when(number.startswith("-"), "-").otherwise("")
    integer_text = F.concat(sign, F.rpad(digits, exponent.cast("int"), "0"))
    is_valid_integer = exponent.between(
        F.length(digits), F.length(number) + _MOST_IMPLIED_ZEROS
    )
    return F.when(digits == "", "0").when(is_valid_integer, integer_text)


def _significand_and_exponent(number: Column) -> tuple[Column, Column]:
    """Return the significant digits and exponent such that the number's magnitude is `0.<digits> * 10**exponent`."""
    integer_part, fractional_part, raw_exponent = (
        F.regexp_extract(number, _PARTS, group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fractional_part), F.lit("0"))
    exponent = (
        F.length(digits)
        - F.length(fractional_part)
        + F.coalesce(raw_exponent.try_cast("double"), F.lit(0))
    )
    return F.rtrim(digits, F.lit("0")), exponent


def parse_plain_number(text: Column, data_type: str = MONEY) -> Column:
    """Parse a worksheet number such as `-12.5`. Other formats and values that overflow yield null."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(data_type))


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group, ignoring nulls, or null if the group has no values."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str, data_type: str = TOTAL) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def annualize(monthly_amount: Column) -> Column:
    """Multiply a monthly amount by 12."""
    return (monthly_amount * 12).cast(TOTAL)


def ratio_or_null(part: Column, whole: Column) -> Column:
    """Return `part / whole`, or null unless `whole` is positive."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is null, zero or negative.

    A null numerator with a positive denominator yields null, so unknown fees aren't reported as zero.
    """
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)
