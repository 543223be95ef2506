"""Web-server access logs: parsing, rejects, totals per host, hour and day,
active hosts, and the requests-versus-bytes correlation across hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logs import STATUS_PATTERN, is_log_line, log_fields, wall_clock

# Binary logarithm of the number of places in a day's summary of its hosts.
SKETCH_SIZE = 15


def _parsed(lines: DataFrame, column: str) -> DataFrame:
    """Matching lines with their fields array ``_f`` = [host, time, path, bytes].
    The pattern is tested by the filter and applied once more in the
    projection; the field accesses share that one evaluation."""
    line = F.col(column)
    return lines.where(is_log_line(line)).select("*", log_fields(line).alias("_f"))


def accepted_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """(host, path, bytes) of every line matching the log pattern, repeats
    kept; the time is not parsed (the aggregates below do not need it)."""
    return _parsed(lines, column).select(
        F.get("_f", 0).alias("host"),
        F.get("_f", 2).alias("path"),
        F.get("_f", 3).try_cast("bigint").alias("bytes"),
    )


def parse_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """(host, datetime, path, bytes): accepted lines with the wall-clock time
    as written, zone offset ignored; an impossible date gives a null datetime
    and the row stays."""
    return _parsed(lines, column).select(
        F.get("_f", 0).alias("host"),
        wall_clock(F.get("_f", 1)).alias("datetime"),
        F.get("_f", 2).alias("path"),
        F.get("_f", 3).try_cast("bigint").alias("bytes"),
    )


def log_ingest(lines: DataFrame, column: str = "line") -> DataFrame:
    """parse_log_lines plus ``id``, a fresh UUID per row.  Spark seeds the UUID
    generator per partition, so a retried task regenerates the same ids."""
    return parse_log_lines(lines, column).withColumn("id", F.expr("uuid()"))


def log_rejects(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """The lines the ingest rejects, with ``keep`` columns, exactly as stored."""
    return lines.where(~is_log_line(F.col(column))).select(*keep, column)


def bytes_total(logs: DataFrame) -> DataFrame:
    """(total_bytes) over every stored row."""
    return logs.agg(F.sum("bytes").alias("total_bytes"))


def bytes_by_host(logs: DataFrame) -> DataFrame:
    """(host, requests, total_bytes).  The partial aggregate collapses a busy
    host inside each task before the shuffle."""
    return logs.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )


def daily_requests(logs: DataFrame) -> DataFrame:
    """(day, requests, hosts, total_bytes) per calendar day of the wall-clock
    time; rows with an impossible date form the null day."""
    return logs.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.sum("bytes").alias("total_bytes"),
    )


def moments(by_host: DataFrame) -> DataFrame:
    """(n, x, x2, y, y2, xy): exact sums over hosts of x = requests and
    y = total_bytes, squares and products in DECIMAL(38,0)."""
    x = F.col("requests")
    y = F.col("total_bytes")
    xd = x.cast("decimal(38,0)")
    yd = y.cast("decimal(38,0)")
    return by_host.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("x"),
        F.sum(xd * xd).cast("decimal(38,0)").alias("x2"),
        F.sum(y).alias("y"),
        F.sum(yd * yd).cast("decimal(38,0)").alias("y2"),
        F.sum(xd * yd).cast("decimal(38,0)").alias("xy"),
    )


def correlation(by_host: DataFrame) -> DataFrame:
    """(r, r2): Pearson correlation of requests and total_bytes across hosts.

    r = (n*Sxy - Sx*Sy) / (sqrt(n*Sx2 - Sx^2) * sqrt(n*Sy2 - Sy^2)), with the
    sums and the three differences exact in DECIMAL(38,0), so the result does
    not depend on row order or partitioning: the same lines give the same r
    from raw text or from the stored table.  Should a sum overflow 38
    digits, the stable central-moment form (covariance over standard
    deviations) is used instead.  Zero variance or fewer than two hosts give
    null, not a division error; r is clamped to [-1, 1] against rounding."""
    x = F.col("requests")
    y = F.col("total_bytes")
    xd, yd = x.cast("decimal(38,0)"), y.cast("decimal(38,0)")
    xf, yf = x.cast("double"), y.cast("double")
    sums = by_host.agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        # A product of two BIGINTs fits 38 digits; only a sum can overflow,
        # and try_sum then gives null, which selects the stable form below.
        F.try_sum(xd).alias("sx"),
        F.try_sum(yd).alias("sy"),
        F.try_sum(xd * xd).alias("sx2"),
        F.try_sum(yd * yd).alias("sy2"),
        F.try_sum(xd * yd).alias("sxy"),
        F.var_pop(xf).alias("vx_f"),
        F.var_pop(yf).alias("vy_f"),
        F.covar_pop(xf, yf).alias("c_f"),
    )

    def spread(a: str, b: str, ab: str) -> Column:
        return F.try_subtract(F.try_multiply(F.col("n"), F.col(ab)), F.try_multiply(F.col(a), F.col(b)))

    cov, vx, vy = spread("sx", "sy", "sxy"), spread("sx", "sx", "sx2"), spread("sy", "sy", "sy2")
    exact = F.when(
        (vx > 0) & (vy > 0), cov.cast("double") / (F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double")))
    )
    stable = F.when(
        (F.col("vx_f") > 0) & (F.col("vy_f") > 0), F.col("c_f") / (F.sqrt("vx_f") * F.sqrt("vy_f"))
    )
    overflow = cov.isNull() | vx.isNull() | vy.isNull()  # sums are null only on overflow when n >= 2
    raw = F.when(F.col("n") < 2, F.lit(None).cast("double")).when(overflow, stable).otherwise(exact)
    # A CASE, not least/greatest, which would turn a null into a bound.
    r = F.when(raw > 1.0, 1.0).when(raw < -1.0, -1.0).otherwise(raw)
    return sums.select(r.alias("r")).select("r", (F.col("r") * F.col("r")).alias("r2"))


def sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(host, session_start, session_end, requests, total_bytes): each host's
    requests grouped into visits.  A visit ends where the next request comes
    more than ``gap_minutes`` later; rows without a time are left out.

    Requests in one clock window of ``gap_minutes`` always belong to the same
    visit, so they are aggregated first.  Only those totals, at most one per
    host and window, are then put in order per host."""
    parts = logs.where(F.col("datetime").isNotNull()).groupBy("host", F.window("datetime", f"{gap_minutes} minutes")).agg(
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("bytes").alias("bytes"),
    )
    in_time = Window.partitionBy("host").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_time)
    begins = F.coalesce(pause > F.expr(f"make_dt_interval(0, 0, {gap_minutes})"), F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_time))
    return numbered.groupBy("host", "visit").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("requests"),
        F.sum("bytes").alias("total_bytes"),
    ).drop("visit")


def host_rows(stored: DataFrame, host: str) -> DataFrame:
    """Every stored row of one host, compared exactly.  The filter reaches the
    scan, where a table clustered by host is opened only at that host's files."""
    return stored.where(F.col("host") == host).select("host", "datetime", "path", "bytes", "id")


def hourly_traffic(lines: DataFrame, column: str = "line") -> DataFrame:
    """(hour, requests, client_errors, server_errors, total_bytes) of accepted
    lines, repeats counted, by the wall-clock hour as written; impossible dates
    form the null hour.  Works on a stream of lines as well as on a table."""
    time = wall_clock(F.get("_f", 1))
    hour = time - F.make_dt_interval(mins=F.minute(time), secs=F.second(time))
    parsed = _parsed(lines, column).select(
        hour.alias("hour"),
        F.regexp_extract(F.col(column), STATUS_PATTERN, 1).try_cast("int").alias("status"),
        F.get("_f", 3).try_cast("bigint").alias("bytes"),
    )
    return parsed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("bytes").alias("total_bytes"),
    )


def daily_host_sketches(logs: DataFrame) -> DataFrame:
    """(day, hosts): a mergeable summary of the distinct hosts of each day, of
    at most 32 KB however many hosts there are."""
    dated = logs.where(F.col("datetime").isNotNull())
    return dated.groupBy(F.to_date("datetime").alias("day")).agg(F.hll_sketch_agg("host", F.lit(SKETCH_SIZE)).alias("hosts"))


def active_hosts(sketches: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """(day, span, hosts): about how many distinct hosts were active in the
    ``span`` days up to each day, merged from stored daily summaries; the usual
    error is 0.6 %."""
    days = sketches.select(F.col("day").alias("served")).distinct()
    each = sketches.select("day", "hosts", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    served = each.select("span", "hosts", F.explode(F.sequence(F.col("day"), F.expr("date_add(day, span - 1)"))).alias("served"))
    merged = served.join(days, "served", "left_semi").groupBy(F.col("served").alias("day"), "span").agg(F.hll_union_agg("hosts").alias("hosts"))
    return merged.select("day", "span", F.hll_sketch_estimate("hosts").alias("hosts"))
