"""Access-log jobs over the ``log_lines`` table (file_name, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import LOG_PATTERN
from quarry.operators import logs as ops
from quarry.sources import readers, sinks, tables
from quarry.sources.schemas import LOG_SCHEMA
from quarry.workspace import fresh_path

# The stored log table is keyed by (host, id).
LOG_TABLE_KEY = ["host", "id"]

# Host of the lookup report: the busiest relay.
LOOKUP_HOST = "cache-gw1.relay.example.net"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "log_lines")


def store_log_table(
    logs: DataFrame, path: str, fmt: str = "parquet", cluster: bool = False, **options: str
) -> None:
    """Write ingested rows as the log table keyed by (host, id).  By default
    each file is sorted on (host, id) where it is written, with no shuffle:
    ingest is the bulk path and should not move every row once more.  Pass
    ``cluster=True`` to range-partition on (host, id) first, which spreads a
    host sending a large share of the traffic over several narrow files."""
    sinks.write_keyed_table(logs.select(*LOG_SCHEMA.fieldNames()), path, LOG_TABLE_KEY, fmt, cluster=cluster, **options)


def read_log_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The stored log table, with the sub-folders that streams have added to it."""
    if path:
        options = {"recursiveFileLookup": "true", **options}
    return readers.read_table(spark, path, LOG_SCHEMA, fmt, **options)


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line, store the accepted rows as a new log table in the
    shared folder and return that table."""
    path = fresh_path(spark, "log-table")
    store_log_table(ops.log_ingest(_lines(spark, data_dir)), path)
    return read_log_table(spark, path)


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line): the lines the ingest rejects, kept apart with their source file."""
    return ops.log_rejects(_lines(spark, data_dir))


def log_bytes_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """(total_bytes): bytes served over every accepted log line."""
    return ops.bytes_total(ops.accepted_lines(_lines(spark, data_dir)))


def log_bytes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, requests, total_bytes): requests and bytes per client host."""
    return ops.bytes_by_host(ops.accepted_lines(_lines(spark, data_dir)))


def log_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n, x, x2, y, y2, xy): exact sums over hosts behind the requests-versus-bytes correlation."""
    return ops.moments(ops.bytes_by_host(ops.accepted_lines(_lines(spark, data_dir))))


def log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation computed from the raw lines in one job; dates are not parsed."""
    return ops.correlation(ops.bytes_by_host(ops.accepted_lines(_lines(spark, data_dir))))


def log_correlation_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation read back from a stored log table built from the lines."""
    return ops.correlation(ops.bytes_by_host(log_ingest(spark, data_dir)))


def log_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, requests, hosts, total_bytes) per calendar day of the logged wall-clock time."""
    return ops.daily_requests(ops.parse_log_lines(_lines(spark, data_dir)))


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, session_start, session_end, requests, total_bytes): visits, ended by 30 minutes without a request."""
    return ops.sessions(ops.parse_log_lines(_lines(spark, data_dir)))


def log_host_lookup(spark: SparkSession, data_dir: str, host: str = LOOKUP_HOST) -> DataFrame:
    """(host, datetime, path, bytes, id): all rows of one host, read by key from a log table clustered on it."""
    path = fresh_path(spark, "log-table")
    store_log_table(ops.log_ingest(_lines(spark, data_dir)), path, cluster=True)
    return ops.host_rows(read_log_table(spark, path), host)


def log_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, span, hosts): distinct hosts in the day, week and four weeks up to each date, from stored daily summaries."""
    path = fresh_path(spark, "daily-hosts")
    ops.daily_host_sketches(ops.parse_log_lines(_lines(spark, data_dir))).write.parquet(path)
    return ops.active_hosts(spark.read.parquet(path))


_P = LOG_PATTERN.replace("'", "''")

ACCEPTED_LINES_SQL = f"""
WITH accepted AS (
    SELECT line, regexp_extract(line, '{_P}', 1) AS host,
           CAST(regexp_extract(line, '{_P}', 4) AS BIGINT) AS bytes,
           try_strptime(regexp_extract(line, '{_P}', 2), '%d/%b/%Y:%H:%M:%S') AS datetime
    FROM log_lines
    WHERE regexp_matches(line, '{_P}')
),
hosts AS (SELECT host, count(*) AS x, CAST(sum(bytes) AS BIGINT) AS y FROM accepted GROUP BY host)
"""

LOG_LINE_REJECTS_SQL = f"""
SELECT file_name, line FROM log_lines WHERE NOT regexp_matches(line, '{_P}')
"""

LOG_BYTES_TOTAL_SQL = ACCEPTED_LINES_SQL + """
SELECT CAST(sum(bytes) AS BIGINT) AS total_bytes FROM accepted
"""

LOG_BYTES_BY_HOST_SQL = ACCEPTED_LINES_SQL + """
SELECT host, x AS requests, y AS total_bytes FROM hosts
"""

LOG_MOMENTS_SQL = ACCEPTED_LINES_SQL + """
SELECT count(*) AS n, CAST(sum(x) AS BIGINT) AS x, CAST(sum(CAST(x AS HUGEINT) * x) AS DECIMAL(38,0)) AS x2,
       CAST(sum(y) AS BIGINT) AS y, CAST(sum(CAST(y AS HUGEINT) * y) AS DECIMAL(38,0)) AS y2,
       CAST(sum(CAST(x AS HUGEINT) * y) AS DECIMAL(38,0)) AS xy
FROM hosts
"""

LOG_CORRELATION_SQL = ACCEPTED_LINES_SQL + """,
sums AS (
    SELECT CAST(count(*) AS HUGEINT) AS n, sum(CAST(x AS HUGEINT)) AS sx, sum(CAST(x AS HUGEINT) * x) AS sx2,
           sum(CAST(y AS HUGEINT)) AS sy, sum(CAST(y AS HUGEINT) * y) AS sy2, sum(CAST(x AS HUGEINT) * y) AS sxy
    FROM hosts
),
r AS (
    SELECT CASE WHEN n * sx2 - sx * sx > 0 AND n * sy2 - sy * sy > 0
                THEN CAST(n * sxy - sx * sy AS DOUBLE)
                     / (sqrt(CAST(n * sx2 - sx * sx AS DOUBLE)) * sqrt(CAST(n * sy2 - sy * sy AS DOUBLE)))
           END AS r
    FROM sums
)
SELECT r, r * r AS r2 FROM r
"""

LOG_DAILY_REQUESTS_SQL = ACCEPTED_LINES_SQL + """
SELECT CAST(datetime AS DATE) AS day, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM accepted
GROUP BY 1
"""

LOG_SESSIONS_SQL = ACCEPTED_LINES_SQL + """,
timed AS (
    SELECT host, datetime, bytes,
           CASE WHEN datetime - lag(datetime) OVER (PARTITION BY host ORDER BY datetime) <= INTERVAL 30 MINUTE
                THEN 0 ELSE 1 END AS begins
    FROM accepted WHERE datetime IS NOT NULL
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY datetime RANGE UNBOUNDED PRECEDING) AS visit FROM timed
)
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, visit
"""

# Ids are new in every stored table, so only the other columns can be stated.
LOG_HOST_ROWS_SQL = ACCEPTED_LINES_SQL + f"""
SELECT host, datetime, regexp_extract(line, '{_P}', 3) AS path, bytes FROM accepted WHERE host = '{LOOKUP_HOST}'
"""


def run_log_ingest(
    spark: SparkSession,
    log_dir: str,
    table_path: str,
    rejects_path: str | None = None,
    partitions: int | None = None,
    fmt: str = "parquet",
    **options: str,
) -> None:
    """A folder of (gzip) access-log files in; the accepted rows stored as the
    log table keyed by (host, id); rejected lines, with their file name,
    written apart as JSON when ``rejects_path`` is given."""
    lines = readers.read_text_lines(spark, log_dir, partitions, with_file_name=True, any_line_end=True)
    store_log_table(ops.log_ingest(lines, "value"), table_path, fmt, **options)
    if rejects_path:
        rejects = ops.log_rejects(lines, "value").withColumnRenamed("value", "line")
        rejects.write.mode("overwrite").json(rejects_path)


def run_log_correlation(spark: SparkSession, log_dir: str) -> DataFrame:
    """(r, r2) from a folder of raw log files."""
    lines = readers.read_text_lines(spark, log_dir, any_line_end=True)
    return ops.correlation(ops.bytes_by_host(ops.accepted_lines(lines, "value")))


def run_log_host_lookup(spark: SparkSession, table_path: str, host: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """All rows of one host from the stored log table."""
    return ops.host_rows(read_log_table(spark, table_path, fmt, **options), host)


def run_log_correlation_stored(spark: SparkSession, table_path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """(r, r2) from the stored log table."""
    return ops.correlation(ops.bytes_by_host(read_log_table(spark, table_path, fmt, **options)))


def log_lines_with_name(lines: DataFrame) -> DataFrame:
    """Text-file rows (value, file_name) as log_lines rows (file_name, line)."""
    return lines.select("file_name", F.col("value").alias("line"))
