"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A time of day as HH:MM:SS with an optional dot and 1 to 6 fraction digits.
# \z anchors at the very end: Java's $ would also accept a final newline.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"

# National id (CURP) shape: 4 letters, 6 digits (birth date), H or M,
# 5 letters, then 2 letters or digits.
CURP_PATTERN = r"^[A-Z]{4}[0-9]{6}[HM][A-Z]{5}[A-Z0-9]{2}\z"


def valid_time(col: Column | str) -> Column:
    """True when the text is a valid time of day; NULL for NULL."""
    return F.col(col).rlike(TIME_PATTERN) if isinstance(col, str) else col.rlike(TIME_PATTERN)


def ends_in_digit(col: Column) -> Column:
    """True when the very last character is a digit 0-9."""
    return col.rlike(r"[0-9]\z")


def fits_width(col: Column, width: int) -> Column:
    """True when the text, trailing spaces removed, has at most ``width`` characters.

    NULL passes (returns NULL, which filters treat as not offending).
    """
    return F.char_length(F.rtrim(col)) <= F.lit(width)


def normalise_text(col: Column) -> Column:
    """Trim white space at both ends, collapse inner runs to one space, lower-case."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def catalog_list(catalogo: DataFrame, name: str, *cols: str) -> DataFrame:
    """One lookup list from the catalogue, as a broadcast-ready DataFrame.

    The catalogue is a fixed-size table (a few thousand rows, independent of
    the data volume), so broadcasting a slice of it is always safe; repeated
    rows are dropped so a lookup never multiplies rows.
    """
    columns = cols or ("clave", "etiqueta", "numero", "padre")
    slice_ = (catalogo.filter(F.col("catalogo") == F.lit(name))
              .select(*columns).dropDuplicates(["clave"]))
    return F.broadcast(slice_)


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum returned as decimal(38,2)."""
    return F.sum(col).cast(DecimalType(38, 2))


def percent_of(part: Column, total: Column) -> Column:
    """part * 100 / total, exact, rounded half-up to six decimals.

    Spark's decimal division rounds half-up to the result scale, which is 6
    for two decimal(38,2) operands.  A zero total raises (ANSI mode).
    """
    num = (part * F.lit(100)).cast(DecimalType(38, 2))
    return (num / total.cast(DecimalType(38, 2))).cast(DecimalType(38, 6))


def stay_days(start: Column, end: Column) -> Column:
    """Billed days of a stay: both end days count."""
    return F.datediff(end, start) + F.lit(1)


def fitted(col: Column, width: int) -> Column:
    """A value as a column of that width stores it: excess trailing spaces are cut."""
    return F.when(F.char_length(col) > width, F.substring(col, 1, width)).otherwise(col)
