"""Hourly traffic figures that follow the access log as it grows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarry.operators.logs import hourly_traffic


def run_live_traffic(
    lines: DataFrame,
    checkpoint: str,
    result_path: str,
    timeout_seconds: float | None = None,
    until_drained: bool = True,
) -> DataFrame:
    """Keep requests, failed requests and bytes per hour up to date over a
    stream of (file_name, line) rows, and return the latest figures.

    After every micro-batch the figures of all hours replace ``result_path``.
    A line counts in its hour however late it comes, so no hour is ever closed;
    the state is one row per hour of the log.  Progress is kept in
    ``checkpoint``, so a restart neither loses lines nor counts any twice."""
    spark: SparkSession = lines.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, since coalesce(1) would bring up to date all hours in one task.
        batch.repartition(1).write.mode("overwrite").parquet(result_path)

    figures = hourly_traffic(lines)
    writer = figures.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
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
        return spark.read.schema(figures.schema).parquet(result_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], figures.schema)  # nothing has arrived yet
