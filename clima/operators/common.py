"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension-like inputs larger than this many rows are joined by shuffle instead
# of being broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count against ``max_rows``.

    Above the bound the plain DataFrame is returned and the join shuffles (AQE
    may still convert it at run time from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def max_or_zero(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the maximum of ``col`` in ``df``, 0 when empty."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def fresh_id(line_no: Column, stored: DataFrame) -> Column:
    """``max(stored id) + line_no``: an unused id per export line without numbering rows.

    Export line numbers are unique and start at 1; a line number below 1
    fails the job rather than risk reusing a stored id.
    """
    return F.when(line_no >= 1, line_no + max_or_zero(stored, "id")).otherwise(
        F.raise_error(F.lit("export line numbers must be >= 1")).cast("long"))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def stddev_or_zero(c: Column) -> Column:
    """Sample deviation, 0 for a single value."""
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def lead_columns(df: DataFrame, first: list[str]) -> DataFrame:
    """``df`` with the ``first`` columns in that order, followed by the remaining columns."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def number_in_order(df: DataFrame, order_col: str, name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ascending order of ``order_col`` (whose values are unique).

    A window ordered over the whole table would run in one task. Instead the
    rows are sorted by a distributed range sort, stored with their position
    inside their sort partition, and numbered by that position plus the row
    counts of all earlier partitions; only one count per partition reaches
    the driver.
    """
    from clima.session import materialize

    ordered = materialize(df.orderBy(order_col).withColumn("_pos", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(F.col("_pos"), 33)
    counts = sorted((r[0], r[1]) for r in ordered.groupBy(part.alias("p")).count().collect())
    if not counts:
        return ordered.drop("_pos").withColumn(name, F.lit(None).cast("long"))
    offsets, total = [], 0
    for p, n in counts:
        offsets += [F.lit(p), F.lit(total)]
        total += n
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn(name, (F.element_at(F.create_map(*offsets), part) + local + 1).cast("long")).drop("_pos")


def total_before(df: DataFrame, order_col: str, value_col: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over all rows with a smaller ``order_col`` (unique values).

    A running sum ordered over the whole table would run in one task. As in
    :func:`number_in_order`, rows are range-sorted and kept (persisted) with
    their sort position; each partition's running sum is a window over that
    partition alone, and the totals of earlier partitions (one row per
    partition, on the driver) are added to it.
    """
    from pyspark import StorageLevel
    from pyspark.sql import Window

    ordered = df.orderBy(order_col).withColumn("_pos", F.monotonically_increasing_id()).persist(
        StorageLevel.MEMORY_AND_DISK)
    part = F.shiftright(F.col("_pos"), 33)
    totals = sorted((r[0], r[1]) for r in ordered.groupBy(part.alias("p")).agg(F.sum(value_col)).collect())
    if not totals:
        return ordered.drop("_pos").withColumn(name, F.lit(None).cast("double"))
    offsets, run = [], 0.0
    for p, total in totals:
        offsets += [F.lit(p), F.lit(float(run))]
        run += float(total or 0)
    within = F.sum(value_col).over(Window.partitionBy(part).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))
    return ordered.withColumn(name, F.element_at(F.create_map(*offsets), part) + F.coalesce(within, F.lit(0.0))).drop(
        "_pos")
