"""Running-total threshold crossing, computed without sending a whole key's
rows to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def threshold_crossing(
    df: DataFrame, key: Sequence[str], order: str, value: str, threshold: float
) -> DataFrame:
    """(trials, mean_steps) over keys whose running sum of ``value`` reaches
    ``threshold``.

    Rows of a key are taken in ``order`` and then by ascending ``value``
    (rows with a null value are ignored); steps is the 1-based position of
    the first row where the running sum is >= threshold.  Values must be non-negative, so the running sum never
    falls.  Sums are exact: integers as such, fractional values (uniform
    draws in [0, 1) with threshold 1 give a mean of about e) as decimals with
    twelve places.  Values that aren't finite numbers are ignored like nulls.

    A key with a huge number of rows never lands in one task: rows are first
    counted per (key, order, value), then summed per (key, order), and only
    those per-order totals, at most one row per distinct ``order`` value, are
    scanned with a window per key.  The crossing is then located inside the
    single order value where it happens, again over (value, count) groups; a
    run of equal values is stepped through with integer division.
    """
    key = list(key)
    integral = isinstance(df.schema[value].dataType, T.IntegralType)
    num = "bigint" if integral else "decimal(24,12)"
    if integral:
        # An integer running sum reaches a fractional threshold at its ceiling.
        threshold = math.ceil(threshold)
    t = F.lit(threshold).cast(num)
    df = df.withColumn(value, F.col(value).try_cast(num)).where(F.col(value).isNotNull())
    if threshold <= 0:
        # The first reading already reaches a non-positive threshold.
        firsts = df.select(*key).distinct()
        return firsts.agg(
            F.count(F.lit(1)).alias("trials"),
            F.when(F.count(F.lit(1)) > 0, F.lit(1.0)).alias("mean_steps"),
        )

    # Thirteen digits for a count leave room for all twelve places in the product.
    count = F.count(F.lit(1)).cast("bigint" if integral else "decimal(13,0)")
    # The join below drops null keys; without them here as well, both of its
    # sides ask for the same counts and Spark works those out once.
    for column in (*key, order):
        df = df.where(F.col(column).isNotNull())
    by_value = df.groupBy(*key, order, value).agg(count.alias("n"))
    by_order = by_value.groupBy(*key, order).agg(
        F.sum(F.col(value) * F.col("n")).alias("total"),
        F.sum("n").alias("rows"),
    )
    before = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    by_order = by_order.select(
        *key,
        order,
        "total",
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    crossing = by_order.where(
        (F.col("sum_before") < t) & (F.col("sum_before") + F.col("total") >= t)
    ).select(*key, order, "sum_before", "rows_before")

    within = Window.partitionBy(*key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    cand = by_value.join(crossing, [*key, order])
    cand = cand.select(
        *key,
        F.col(value).alias("v"),
        "n",
        (F.col("sum_before") + F.coalesce(F.sum(F.col(value) * F.col("n")).over(within), F.lit(0))).alias("acc"),
        (F.col("rows_before") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("pos"),
    )
    hit = cand.where((F.col("acc") < t) & (F.col("acc") + F.col("v") * F.col("n") >= t))
    # Within a run of n equal values v, the m-th reaches the threshold where
    # m = ceil((threshold - acc) / v); v > 0 here because the run crosses.
    hit = hit.withColumn("missing", t - F.col("acc"))
    m = F.expr("missing div v") + (F.col("missing") % F.col("v") > 0).cast("bigint")
    steps = F.col("pos").cast("bigint") + m
    return hit.agg(F.count(F.lit(1)).alias("trials"), F.avg(steps).alias("mean_steps"))
