"""Null handling, date parsing and rounding rules.

Every job applies the same rules, so they live here as plain Column expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that pandas' CSV reader treats as a missing value by default, in its own order.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Sale dates are accepted only in these two ISO shapes; anything else is null, a final newline included.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into SQL NULL (NaN would poison avg, min and max)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def usable(c: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def parse_sale_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a real calendar time, as timestamp_ntz.

    Day-first text, impossible dates (2023-02-30), junk and empty text give null. The
    shape is checked first so that the lenient cast cannot accept other layouts; the cast
    then rejects impossible calendar values. The result does not depend on the session
    time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    shaped = c.rlike(_ISO_DATE) | c.rlike(_ISO_DATETIME)
    return F.when(shaped, c.try_cast("timestamp_ntz"))


def parse_day(c: Column | str) -> Column:
    """'YYYY-MM-DD' only, as that day at midnight (timestamp_ntz); anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ISO_DATE), c.try_cast("timestamp_ntz"))


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round half to even after scaling, the rule of numpy and pandas.

    Spark's round is half-up and bround works on the decimal expansion; rint on the scaled
    double reproduces numpy.round exactly. Adding 0.0 clears a negative zero.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = 10.0 ** decimals
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def epoch_seconds(c: Column | str) -> Column:
    """A timestamp_ntz read as UTC wall-clock time, in seconds since 1970-01-01 (double)."""
    c = F.col(c) if isinstance(c, str) else c
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", origin, c).cast("double") / F.lit(1e6)
