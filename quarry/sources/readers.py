"""Readers for the raw formats the jobs consume.

Every reader takes a path (file, folder or glob) and a declared schema, so a
scan never infers types and Catalyst can prune columns and push filters into
the file scan.  Compressed text (``.gz``, ``.bz2``) is decompressed by file
extension; gzip files are not splittable, so callers with few large gzip files
may pass ``partitions`` to rebalance after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import (
    COLOUR_SCHEMA,
    COMMENT_SCHEMA,
    DAILY_TMAX_SCHEMA,
    OBSERVATION_SCHEMA,
    PAGECOUNT_SCHEMA,
)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """A stored table.  ``fmt`` and ``options`` pass straight to the data source,
    so a connector such as a wide-column store is read with its own format name
    and keyspace/table options; Parquet is the default."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_text_lines(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    with_file_name: bool = False,
    any_line_end: bool = False,
) -> DataFrame:
    """Text files as one row per line in column ``value``; lines end at ``\\n``
    only, so a stray carriage return stays inside its line.  With
    ``any_line_end`` they also end at ``\\r\\n`` and ``\\r``."""
    reader = spark.read if any_line_end else spark.read.option("lineSep", "\n")
    df = reader.text(path)
    if with_file_name:
        df = df.select("value", F.col("_metadata.file_name").alias("file_name"))
    if partitions:
        df = df.repartition(partitions)
    return df


def read_comments(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """JSON-lines comment records with the declared 21-field schema.  ``mode``
    is Spark's JSON parse mode: PERMISSIVE keeps malformed lines as null
    fields, FAILFAST raises, DROPMALFORMED skips them."""
    return spark.read.schema(COMMENT_SCHEMA).option("mode", mode).json(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV climate readings with the declared 8-field schema."""
    return spark.read.schema(OBSERVATION_SCHEMA).option("header", "false").csv(path)


def read_daily_tmax(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV daily maxima with the declared 6-field schema."""
    return spark.read.schema(DAILY_TMAX_SCHEMA).option("header", "false").csv(path)


def read_colours(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV colour samples: R, G, B, word."""
    return spark.read.schema(COLOUR_SCHEMA).option("header", "false").csv(path)


def read_pagecount_files(spark: SparkSession, path: str) -> DataFrame:
    """Space-delimited hourly page-count files with quoting off (a title may
    start with a double quote), plus the source file name, which carries the
    hour.  Columns: file_name, language, title, views, bytes."""
    df = (
        spark.read.schema(PAGECOUNT_SCHEMA)
        .option("sep", " ")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .csv(path)
    )
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        "language",
        "title",
        "views",
        "bytes",
    )


# One page-count line with the hour in the first field:
# '20160801-120000 en Some_Page 42 9000'.
PAGECOUNT_LINE_SCHEMA = T.StructType([T.StructField("stamp", T.StringType()), *PAGECOUNT_SCHEMA.fields])


def read_pagecount_lines(spark: SparkSession, path: str) -> DataFrame:
    """Space-delimited page-count lines that carry their hour in the first
    field, quoting off.  Columns: hour ('yyyyMMdd-HH'), language, title,
    views, bytes."""
    df = (
        spark.read.schema(PAGECOUNT_LINE_SCHEMA)
        .option("sep", " ")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .csv(path)
    )
    hour = F.regexp_extract("stamp", r"^(\d{8}-\d{2})", 1)
    return df.select(hour.alias("hour"), "language", "title", "views", "bytes")
