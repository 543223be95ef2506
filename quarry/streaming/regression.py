"""Least-squares line through every (x, y) point received on a message stream."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent
# (\z: the field ends there, with no trailing line break).
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

RANGES = "partition_id int, first long, last long"
MOMENTS = "n long, mean_x double, mean_y double, min_x double, max_x double, xx double, xy double"
LINE = "slope double, intercept double"


def decode_points(messages: DataFrame) -> DataFrame:
    """(x, y) from each message value 'x y' (UTF-8, split on single spaces);
    messages without two such numbers are dropped, fields after the second
    ignored."""
    fields = F.split(F.col("value").cast("string"), " ")
    x, y = F.get(fields, 0), F.get(fields, 1)
    ok = F.coalesce(x.rlike(DECIMAL_NUMBER) & y.rlike(DECIMAL_NUMBER), F.lit(False))
    return messages.where(ok).select(x.cast("double").alias("x"), y.cast("double").alias("y"))


def regression(points: DataFrame) -> DataFrame:
    """(slope, intercept) of y = slope * x + intercept over all points; null
    when x takes fewer than two distinct values.  regr_slope and
    regr_intercept keep central moments, so partial results from tasks and
    micro-batches merge exactly."""
    return points.agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept")
    )


def new_and_received(batch: DataFrame, received: DataFrame) -> DataFrame:
    """A batch's messages and the offset ranges received before, in one table:
    (partition_id, first, last, value, is_new, run).

    In each partition the rows are read by offset.  A message is new unless a
    range or an earlier copy reaches it, and rows that touch have the same
    ``run``.  One task reads a partition's messages, as when they are received."""
    messages = batch.select("partition_id", F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"), "value", F.lit(1).alias("kind"))
    ranges = received.select("partition_id", "first", "last", F.lit(None).cast("binary").alias("value"), F.lit(0).alias("kind"))
    by_offset = Window.partitionBy("partition_id").orderBy("first", "kind")
    before = F.max("last").over(by_offset.rowsBetween(Window.unboundedPreceding, -1))
    rows = messages.unionByName(ranges).withColumn("before", before)
    is_new = (F.col("kind") == 1) & F.coalesce(F.col("first") > F.col("before"), F.lit(True))
    apart = F.coalesce(F.col("first") > F.col("before") + 1, F.lit(True))
    return rows.select("partition_id", "first", "last", "value", is_new.alias("is_new"), F.count_if(apart).over(by_offset).alias("run"))


def moments(points: DataFrame) -> Moments:
    """Number, means, range of x and central sums of (x, y) points."""
    n = F.count(F.lit(1))
    row = points.agg(n, F.avg("x"), F.avg("y"), F.min("x"), F.max("x"), F.var_pop("x") * n, F.covar_pop("x", "y") * n).first()
    return Moments(*row) if row[0] else Moments()


@dataclass(frozen=True)
class Moments:
    """What a least-squares line needs to know of the points so far."""

    n: int = 0
    mean_x: float = 0.0
    mean_y: float = 0.0
    min_x: float = math.inf
    max_x: float = -math.inf
    xx: float = 0.0
    xy: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not n:
            return self
        dx, dy, weight = other.mean_x - self.mean_x, other.mean_y - self.mean_y, other.n / n
        return Moments(
            n,
            self.mean_x + dx * weight,
            self.mean_y + dy * weight,
            min(self.min_x, other.min_x),
            max(self.max_x, other.max_x),
            self.xx + other.xx + dx * dx * self.n * weight,
            self.xy + other.xy + dx * dy * self.n * weight,
        )

    def line(self) -> tuple[float | None, float | None]:
        """(slope, intercept); nulls when x takes fewer than two values."""
        if not self.min_x < self.max_x:
            return None, None
        slope = self.xy / self.xx
        return slope, self.mean_y - slope * self.mean_x


def run_stream_regression(
    messages: DataFrame,
    checkpoint: str,
    result_path: str,
    timeout_seconds: float | None = None,
    until_drained: bool = True,
) -> DataFrame:
    """Run the regression over ``messages`` and return the latest result.

    After every micro-batch the complete current result (one row) replaces
    ``result_path``; state and progress live in ``checkpoint``, so running
    again with the same checkpoint resumes without losing or double-counting
    messages.  With ``until_drained`` the query processes what is available
    and stops; otherwise it runs until ``timeout_seconds`` pass.

    The state is seven numbers and the ranges of offsets received: one range
    per partition, and one more for each gap, however long the stream runs.
    Batches write it to two folders in turn, so a batch that is repeated after
    a stop starts from the state before it."""
    spark: SparkSession = messages.sparkSession

    def state(batch_id: int, name: str) -> str:
        return f"{checkpoint}/line/{batch_id % 2}/{name}"

    def update(batch: DataFrame, batch_id: int) -> None:
        received, total = spark.createDataFrame([], RANGES), Moments()
        if batch_id:
            received = spark.read.schema(RANGES).parquet(state(batch_id - 1, "ranges"))
            total = Moments(*spark.read.parquet(state(batch_id - 1, "moments")).first())
        rows = new_and_received(batch, received).persist()
        try:
            total += moments(decode_points(rows.where("is_new")))
            ranges = rows.groupBy("partition_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            ranges.drop("run").write.mode("overwrite").parquet(state(batch_id, "ranges"))
        finally:
            rows.unpersist()
        spark.createDataFrame([astuple(total)], MOMENTS).write.mode("overwrite").parquet(state(batch_id, "moments"))
        spark.createDataFrame([total.line()], LINE).write.mode("overwrite").parquet(result_path)

    writer = messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
    try:
        return spark.read.parquet(result_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has arrived yet: the regression over no points, one row of nulls.
        return spark.createDataFrame([Moments().line()], LINE)
