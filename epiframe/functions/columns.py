"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ENTITY = "entity"
DATE = "date"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi], keeping nulls null.

    ``greatest``/``least`` skip nulls, so a bare clamp would turn a missing
    value into a bound; the guard keeps it missing.
    """
    c = col(c)
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def floor_zero(c: Column | str) -> Column:
    """Raise negative values to 0, keeping nulls null."""
    c = col(c)
    return F.when(c < 0, F.lit(0).cast("long")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into SQL NULL (NaN compares greater than any number in Spark)."""
    c = col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def last_non_null(c: Column | str, order: Column | str = DATE) -> Column:
    """Aggregate: the value of ``c`` on the greatest ``order`` where it is non-null."""
    c = col(c)
    return F.max_by(c, F.when(c.isNotNull(), col(order)))


def entity_window(entity: str = ENTITY, date: str = DATE) -> WindowSpec:
    """Rows of one entity in date order; every offset counts rows, not days."""
    return Window.partitionBy(entity).orderBy(date)


def interpolated_median(c: Column | str) -> Column:
    """Exact median, the mean of the two middle values on an even count."""
    return F.percentile(col(c).cast("double"), F.lit(0.5))


def try_ratio(num: Column, den: Column) -> Column:
    """num/den, null when the denominator is 0 or null."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)
