"""Column expressions shared by the parsers and operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rstrip(c: Column | str, chars: str = " ") -> Column:
    """Remove trailing characters from the set ``chars``."""
    cls = "".join("\\" + ch if ch in "\\]^-[" else ch for ch in chars)
    return F.regexp_replace(col_of(c), f"[{cls}]+\\z", "")


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, carriage returns included."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def parse_int(c: Column | str) -> Column:
    """Integer text as ``int``; NULL for anything else or on overflow."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """Integer text as ``bigint``; NULL for anything else or on overflow."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Decimal text as ``double``; NULL for anything else."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_utc(c: Column | str, pattern: str) -> Column:
    """Parse a wall-clock text as a UTC timestamp, whatever the session zone.

    Impossible or badly padded dates give NULL.
    """
    return F.try_to_timestamp(F.concat(col_of(c), F.lit(" +0000")), F.lit(pattern + " Z"))


def epoch_seconds(c: Column | str) -> Column:
    return F.unix_seconds(col_of(c))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def exact_ratio_desc(num: Column, den: Column) -> list[Column]:
    """Sort keys for ``num / den``, largest first, by exact value.

    Both are positive integers, ``den`` below 2**31. Two such fractions that
    differ do so within 62 binary places: the keys are the whole part and two
    times 31 places.
    """
    keys = []
    for _ in range(3):
        keys.append(F.call_function("div", num, den).desc())
        num = F.pmod(num, den) * F.lit(1 << 31)
    return keys


def money_thousandths(c: Column | str) -> Column:
    """A summed decimal amount divided by 1000, rounded half up to 2 places, as a double."""
    return F.round(col_of(c), -1).cast("double") / 1000


def zero_pad2(c: Column | str) -> Column:
    """Decimal text of an integer with a leading zero for 0 to 9 (123 stays 123)."""
    return F.format_string("%02d", col_of(c))


def keep_parsed(df: DataFrame, ok: Column, columns: list[Column]) -> DataFrame:
    """Select ``columns`` from the rows where ``ok`` holds, parsing each row once.

    A plain filter after a parsing projection is pushed below it by the
    optimizer, which then evaluates the parsing expressions (splits, date
    parsing) again inside the filter. Exploding a zero-or-one element array
    keeps the test and the values in one projection.
    """
    packed = F.when(ok, F.array(F.struct(*columns)))
    return df.select(F.explode(packed).alias("_kept")).select("_kept.*")
