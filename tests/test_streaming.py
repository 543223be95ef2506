"""Streaming jobs over folders of files that the tests fill batch by batch;
results equal the batch computation, also across a stop and restart."""

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import logs as log_ops
from quarry.sources.schemas import MESSAGE_SCHEMA
from quarry.operators.logs import log_ingest
from quarry.plans import logs
from quarry.streaming.log_ingest import run_log_ingest_stream
from quarry.streaming.regression import RANGES, decode_points, regression, run_stream_regression
from quarry.streaming.sources import log_files, message_files


def _messages(spark, folder, rows):
    import datetime as dt

    data = [(p, o, dt.datetime(2025, 3, 1), None, v.encode("utf-8")) for p, o, v in rows]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_decode_points_accepts_only_two_decimal_numbers(spark):
    values = ["1 2", "-1.5 2e3", "+3 -0", "5 6 7", "NaN 4", "12.5", "", "1,5 2", " 1 2", "x y", "1  2", "1.2.3 4"]
    df = spark.createDataFrame([(0, i, None, None, v.encode()) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = [tuple(r) for r in decode_points(df).collect()]
    assert got == [(1.0, 2.0), (-1.5, 2000.0), (3.0, -0.0), (5.0, 6.0)]


def test_regression_over_batches_with_redelivery_and_restart(spark, scratch):
    src, cp, out = f"{scratch}/in", f"{scratch}/cp", f"{scratch}/out"
    _messages(spark, src, [(0, 0, "0 1"), (0, 1, "1 3")])
    first = run_stream_regression(message_files(spark, src), cp, out).collect()[0]
    assert first.slope == pytest.approx(2.0) and first.intercept == pytest.approx(1.0)
    # A redelivered message (same partition and offset), junk, and new points.
    _messages(spark, src, [(0, 1, "1 3"), (0, 2, "junk"), (1, 0, "2 5")])
    _messages(spark, src, [(1, 1, "3 7.5")])
    final = run_stream_regression(message_files(spark, src), cp, out).collect()[0]
    batch = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0), (3.0, 7.5)], "x double, y double")
    want = regression(batch).collect()[0]
    assert final.slope == pytest.approx(want.slope, rel=1e-12)
    assert final.intercept == pytest.approx(want.intercept, rel=1e-12)


def test_regression_is_null_for_a_single_x(spark, scratch):
    src = f"{scratch}/in"
    _messages(spark, src, [(0, 0, "1 1"), (0, 1, "1 3")])
    got = run_stream_regression(message_files(spark, src), f"{scratch}/cp", f"{scratch}/out").collect()[0]
    assert (got.slope, got.intercept) == (None, None)


# Access-log lines invented for the test.
LINE = 'h{0} - - [01/May/2024:00:00:0{0} -0400] "GET /p{0} HTTP/1.0" 200 {0}0'


def _log_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt") as fh:
        fh.write("\n".join(lines) + "\n")


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, scratch):
    src, table, cp = f"{scratch}/logs", f"{scratch}/table", f"{scratch}/cp"
    _log_file(src, "a.log.gz", [LINE.format(1), LINE.format(1), "garbage"])
    _log_file(src, "b.log.gz", [LINE.format(2), 'x - - [32/May/2024:00:00:00 -0400] "GET / HTTP/1.0" 200 5'])
    first = run_log_ingest_stream(log_files(spark, src), table, cp).count()
    assert first == 4
    _log_file(src, "c.log.gz", [LINE.format(3)])
    again = run_log_ingest_stream(log_files(spark, src), table, cp)
    assert again.count() == 5
    assert again.select("id").distinct().count() == 5
    assert again.where(F.col("datetime").isNull()).count() == 1
    lines = spark.read.text(src).withColumnRenamed("value", "line")
    batch = sorted(tuple(r) for r in log_ops.parse_log_lines(lines).collect())
    stream = sorted(tuple(r) for r in again.drop("id").collect())
    assert stream == batch


def test_command_line_streams(spark, scratch):
    from quarry.__main__ import main

    src = f"{scratch}/points"
    _messages(spark, src, [(0, 0, "0 1"), (0, 1, "1 3"), (0, 2, "2 5")])
    main(["stream-regression", f"{scratch}/cp", f"{scratch}/line", "--folder", src])
    got = spark.read.parquet(f"{scratch}/line").collect()[0]
    assert got.slope == pytest.approx(2.0) and got.intercept == pytest.approx(1.0)
    _log_file(f"{scratch}/logs", "a.log.gz", [LINE.format(1), "junk"])
    main(["log-ingest-stream", f"{scratch}/logs", f"{scratch}/table", f"{scratch}/cp2"])
    assert logs.read_log_table(spark, f"{scratch}/table").count() == 1


def test_a_field_with_a_trailing_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([(0, 0, None, None, b"1 2\n"), (0, 1, None, None, b"3 4")], MESSAGE_SCHEMA)
    assert [tuple(r) for r in decode_points(df).collect()] == [(3.0, 4.0)]


def test_streamed_rows_join_those_already_stored(spark, scratch):
    # Made-up log lines.
    line = 'h{} - - [01/May/2024:00:00:0{} -0400] "GET /p HTTP/1.0" 200 {}'
    table, source = f"{scratch}/table", f"{scratch}/in"
    stored = spark.createDataFrame([(line.format(i, i, i),) for i in range(3)], "line string")
    logs.store_log_table(log_ingest(stored, "line"), table)
    for day in (3, 5):
        spark.createDataFrame([(line.format(day + i, i, i),) for i in range(2)], "value string").coalesce(1).write.mode("append").text(source)
        run_log_ingest_stream(log_files(spark, source), table, f"{scratch}/cp")
    assert sorted(r.host for r in logs.read_log_table(spark, table).collect()) == [f"h{i}" for i in range(7)]


def test_no_messages_give_one_row_of_nulls(spark, scratch):
    os.makedirs(f"{scratch}/none")
    got = run_stream_regression(message_files(spark, f"{scratch}/none"), f"{scratch}/cp", f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [(None, None)]


def test_state_is_one_range_per_partition_and_gap(spark, scratch):
    src, cp, out = f"{scratch}/in", f"{scratch}/cp", f"{scratch}/out"
    draw = random.Random(3)
    # Made-up points; copies come in the same batch and in later ones.
    points = [(p, o, f"{draw.uniform(-9, 9)} {draw.uniform(1e6, 2e6)}") for p in range(3) for o in range(200)]
    late = points.pop(77)
    sent = draw.sample(points, len(points)) + draw.choices(points, k=300)
    for start in range(0, len(sent), 250):
        _messages(spark, src, sent[start : start + 250])
        run_stream_regression(message_files(spark, src), cp, out)
    ranges = spark.read.schema(RANGES).parquet(*[f"{cp}/line/{(len(sent) - 1) // 250 % 2}/ranges"])
    assert sorted(map(tuple, ranges.collect())) == [(0, 0, 76), (0, 78, 199), (1, 0, 199), (2, 0, 199)]
    _messages(spark, src, [late, late])
    got = run_stream_regression(message_files(spark, src), cp, out).first()
    every = spark.createDataFrame([tuple(map(float, v.split())) for _, _, v in [*points, late]], "x double, y double")
    want = regression(every).first()
    assert (got.slope, got.intercept) == (pytest.approx(want.slope, rel=1e-9), pytest.approx(want.intercept, rel=1e-9))


def test_command_line_log_jobs_in_another_format(spark, scratch):
    from quarry.__main__ import main

    _log_file(f"{scratch}/logs", "a.log.gz", [LINE.format(1), LINE.format(2), LINE.format(2), "junk"])
    main(["log-ingest", f"{scratch}/logs", f"{scratch}/table", "--format", "orc"])
    main(["log-host-lookup", f"{scratch}/table", "h2", f"{scratch}/out", "--format", "orc"])
    assert [(r.host, r.bytes) for r in spark.read.json(f"{scratch}/out").collect()] == [("h2", 20)] * 2
    main(["log-traffic-stream", f"{scratch}/logs", f"{scratch}/traffic", f"{scratch}/cp"])
    assert [(r.requests, r.total_bytes) for r in spark.read.parquet(f"{scratch}/traffic").collect()] == [(3, 50)]
