"""Top rows per group.

Written as a rank or row_number window with a filter, which Spark plans as a
partial WindowGroupLimit before the shuffle: each task keeps only its own top
rows per group, so a group holding a large share of the data never ships more
than k rows (plus ties) per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 1, rank_col: str | None = None
) -> DataFrame:
    """Rows whose rank in their group is at most ``k`` (ties all kept)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_one(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first in ``order``, which should be a
    total order for a deterministic winner."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
