"""Incremental access-log ingest: each new log file is parsed once and its
accepted rows appended to the stored log table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.logs import log_ingest
from quarry.sources.schemas import LOG_SCHEMA


def run_log_ingest_stream(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    timeout_seconds: float | None = None,
    until_drained: bool = True,
) -> DataFrame:
    """Append the parsed rows of a stream of (file_name, line) rows to the
    Parquet log table at ``table_path`` and return the table.

    Each micro-batch is a sub-folder of the table, named for the checkpoint and
    the batch: rows that the table already holds stay readable, and a batch
    that is repeated after a stop replaces its own output.  The source records
    in ``checkpoint`` which files it has read, so none is stored twice."""
    spark: SparkSession = lines.sparkSession
    parsed = log_ingest(lines, "line").select(*LOG_SCHEMA.fieldNames())
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/stream-{stream}-{batch_id}")

    writer = parsed.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(table_path)
