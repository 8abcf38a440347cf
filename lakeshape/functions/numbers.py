"""Column expressions that turn numeric text into numbers without ever failing a row.

Landing amounts and counts arrive as text (``12.99``, `` 7 ``, ``n/a``,
``1,200.00``, ``1e3``). The legacy cast keeps the behaviour of a non-ANSI
string-to-smallint cast: an optional sign, digits and an optional fraction
truncate toward zero, anything else (exponents, separators, currency signs,
out-of-range values) becomes null. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number text the legacy cast accepts: trimmed sign, digits, optional '.' and
# digits, or a '.' with optional digits ('5.', '.5' and '.' all qualify).
LEGACY_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d*)\s*$"

# Number text the exact decimal cast accepts: like the legacy form, but a lone
# '.' is not a number.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# One anchored pattern captures sign and integer digits of the whole text.
_NUMBER_PARTS = r"^\s*([+-]?)(\d*)(?:\.\d*)?\s*$"
_FRACTION_DIGITS = r"\.(\d*)\s*$"
_BODY = r"^\s*(\S*)"

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legacy_number(c: str | Column) -> Column:
    """True when the text has the number form the legacy cast accepts; null stays null."""
    return _col(c).rlike(LEGACY_NUMBER_PATTERN)


def integer_text(c: str | Column) -> Column:
    """Sign, a '0' and the integer digits of accepted number text ('-12.99' -> '-012', '.5' -> '0')."""
    return F.regexp_replace(_col(c), _NUMBER_PARTS, "$10$2")


def legacy_integer(c: str | Column, data_type: T.DataType = T.ShortType()) -> Column:
    """Truncating cast of number text to an integral type; null when out of range or not a number.

    A cheap match test guards a single replacement that keeps sign and integer
    digits; only accepted text reaches the cast.
    """
    v = _col(c)
    return F.when(is_legacy_number(v), integer_text(v).try_cast(data_type))


def legacy_smallint(c: str | Column) -> Column:
    """The legacy string-to-smallint cast: '12.99' -> 12, '-.5' -> 0, '40000' -> null, '1e3' -> null."""
    return legacy_integer(c, T.ShortType())


def is_out_of_range(c: str | Column, data_type: T.DataType = T.ShortType()) -> Column:
    """True for accepted number text whose integer part does not fit the integral type."""
    v = _col(c)
    return is_legacy_number(v) & integer_text(v).try_cast(data_type).isNull()


def has_fraction(c: str | Column) -> Column:
    """True when accepted number text has a non-zero digit after its '.'."""
    return F.regexp_extract(_col(c), _FRACTION_DIGITS, 1).rlike("[1-9]")


def exact_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Number text to a decimal, rounded half away from zero; other text and overflow give null."""
    v = _col(c)
    body = F.regexp_extract(v, _BODY, 1)
    return F.when(v.rlike(DECIMAL_NUMBER_PATTERN), body.try_cast(T.DecimalType(precision, scale)))


def cast_text(c: str | Column, data_type: T.DataType) -> Column:
    """Cast text to a target type the way the clean presets do.

    Integral targets use the legacy truncating rule, decimals the exact
    rounding rule, strings are left alone and every other type uses
    ``try_cast`` so a bad value gives null instead of failing the job.
    """
    v = _col(c)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return legacy_integer(v, data_type)
    if isinstance(data_type, T.DecimalType):
        return exact_decimal(v, data_type.precision, data_type.scale)
    if isinstance(data_type, T.StringType):
        return v.cast(T.StringType())
    return v.try_cast(data_type)


# Text that a typed reader takes for a whole number or a decimal; nothing is trimmed.
STRICT_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
STRICT_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_cast(c: str | Column, data_type: T.DataType) -> Column:
    """Text to a type without any leniency: null for text that is not wholly of the type's form or out of its range.

    Decimals round half away from zero to their scale and may have an exponent.
    """
    v = _col(c)
    if isinstance(data_type, T.StringType):
        return v
    pattern = STRICT_DECIMAL_PATTERN if isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)) else STRICT_INTEGER_PATTERN
    if isinstance(data_type, (T.IntegralType, T.DecimalType, T.DoubleType, T.FloatType)):
        return F.when(v.rlike(pattern), v.try_cast(data_type))
    return v.try_cast(data_type)
