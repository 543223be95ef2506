"""Command-line entry: ``python -m quarry <job> <arguments>`` (``--help`` lists
the jobs).  Each job reads its input files, runs on the current Spark
session (configure it with spark-submit options) and writes its output."""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from quarry.ml.tmax import MODEL_KINDS, forecast_station
from quarry.plans import colour, comments, graph, logs, orders, pageviews, tmax, weather
from quarry.streaming import sources as stream_sources
from quarry.streaming.log_ingest import run_log_ingest_stream
from quarry.streaming.regression import run_stream_regression
from quarry.streaming.traffic import run_live_traffic


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry")
    jobs = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *args: str) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name, help=help_text)
        for a in args:
            sub.add_argument(a)
        return sub

    job("word-count", "word counts of text files", "input", "output").add_argument("--partitions", type=int)
    job("average-score", "mean score per community of JSON comments", "input", "output")
    job("polarity-split", "positive and negative comments of matching communities", "input", "output").add_argument(
        "--contains", default="e"
    )
    job("relative-score", "score over community mean", "input", "output").add_argument("--broadcast", action="store_true")
    job("hourly-max-views", "largest hourly view count", "input", "output")
    job("hourly-top-page", "most viewed page per hour", "input", "output")
    job("hourly-top-pages-with-ties", "every page tied for most views per hour", "input", "output")
    etl = job("weather-etl", "unflagged daily maxima of matching stations", "input", "output")
    etl.add_argument("--prefix", default="CA")
    job("daily-max-range", "stations with the day's largest temperature range", "input", "output").add_argument(
        "--sql", action="store_true"
    )
    ingest = job("log-ingest", "parse access logs into the stored log table", "input", "table")
    ingest.add_argument("--rejects")
    ingest.add_argument("--partitions", type=int)
    job("log-correlation", "requests-versus-bytes correlation of raw logs", "input")
    job("log-correlation-stored", "the correlation from the stored log table", "table")
    job("log-host-lookup", "all stored log rows of one host", "table", "host", "output")
    rep = job("order-report", "orders with their part names", "orders", "lines", "parts", "output")
    rep.add_argument("keys", nargs="+", type=int)
    look = job("order-lookup", "the order report from the denormalized table", "table", "output")
    look.add_argument("keys", nargs="+", type=int)
    bfs = job("bfs", "hop distances and predecessors", "input", "output")
    bfs.add_argument("start", type=int)
    bfs.add_argument("--snapshots", action="store_true")
    sp = job("shortest-path", "a shortest path between two nodes", "input", "output")
    sp.add_argument("start", type=int)
    sp.add_argument("dest", type=int)
    job("orders-denormalize", "store orders with their part names", "orders", "lines", "parts", "output")
    job("order-upsert", "apply the change feed as a new snapshot", "orders", "changes", "output")
    job("denormalized-refresh", "refresh the orders-with-part-names table", "stored", "changes", "lines", "parts", "output")
    cc = job("colour-train", "fit and save a colour classifier", "input", "model")
    cc.add_argument("--lab", action="store_true")
    job("colour-predict", "name the colour of every sample", "model", "input", "output")
    train = job("tmax-train", "fit and save the temperature model", "input", "model")
    train.add_argument("--kind", choices=MODEL_KINDS, default="gbt")
    job("tmax-forecast", "forecast tomorrow's maximum per station", "model", "input", "output")
    job("tmax-evaluate", "score a saved temperature model", "model", "input")
    one = job("tmax-predict-one", "forecast one station's next-day maximum", "model", "station", "date")
    for name in ("latitude", "longitude", "elevation", "tmax"):
        one.add_argument(name, type=float)
    sr = job("stream-regression", "least-squares line over a message stream", "checkpoint", "result")
    sr.add_argument("--folder", help="a folder of Parquet message files")
    sr.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    sr.add_argument("--timeout", type=float, help="seconds to run; without it the stream is drained and stops")
    li = job("log-ingest-stream", "append new log files to the stored log table", "input", "table", "checkpoint")
    li.add_argument("--timeout", type=float, help="seconds to run; without it the folder is drained and stops")
    lt = job("log-traffic-stream", "requests, errors and bytes per hour of a growing log", "input", "result", "checkpoint")
    lt.add_argument("--timeout", type=float, help="seconds to run; without it the folder is drained and stops")
    for name in ("log-ingest", "log-correlation-stored", "log-host-lookup", "order-report", "order-lookup", "orders-denormalize", "order-upsert", "denormalized-refresh"):
        jobs.choices[name].add_argument("--format", default="parquet", help="data source of the stored tables")
    return p


def main(argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry {a.job}").getOrCreate()
    if a.job == "word-count":
        comments.run_word_count(spark, a.input, a.output, a.partitions)
    elif a.job == "average-score":
        comments.run_average_score(spark, a.input, a.output)
    elif a.job == "polarity-split":
        comments.run_polarity_split(spark, a.input, a.output, a.contains)
    elif a.job == "relative-score":
        comments.run_relative_score(spark, a.input, a.output, a.broadcast)
    elif a.job == "hourly-max-views":
        pageviews.run_hourly_max_views(spark, a.input, a.output)
    elif a.job == "hourly-top-page":
        pageviews.run_hourly_top_page(spark, a.input, a.output)
    elif a.job == "hourly-top-pages-with-ties":
        pageviews.run_hourly_top_pages_with_ties(spark, a.input, a.output)
    elif a.job == "weather-etl":
        weather.run_weather_etl(spark, a.input, a.output, a.prefix)
    elif a.job == "daily-max-range":
        weather.run_daily_max_range(spark, a.input, a.output, a.sql)
    elif a.job == "log-ingest":
        logs.run_log_ingest(spark, a.input, a.table, a.rejects, a.partitions, a.format)
    elif a.job == "log-correlation":
        logs.run_log_correlation(spark, a.input).show()
    elif a.job == "log-correlation-stored":
        logs.run_log_correlation_stored(spark, a.table, a.format).show()
    elif a.job == "log-host-lookup":
        logs.run_log_host_lookup(spark, a.table, a.host, a.format).write.mode("overwrite").json(a.output)
    elif a.job == "order-report":
        orders.run_order_report(spark, a.orders, a.lines, a.parts, a.output, a.keys, a.format)
    elif a.job == "order-lookup":
        orders.run_order_lookup(spark, a.table, a.output, a.keys, a.format)
    elif a.job == "bfs":
        graph.run_bfs_distances(spark, a.input, a.output, a.start, snapshots=a.snapshots)
    elif a.job == "shortest-path":
        graph.run_shortest_path(spark, a.input, a.output, a.start, a.dest)
    elif a.job == "orders-denormalize":
        orders.run_orders_denormalize(spark, a.orders, a.lines, a.parts, a.output, a.format)
    elif a.job == "order-upsert":
        orders.run_order_upsert(spark, a.orders, a.changes, a.output, a.format)
    elif a.job == "denormalized-refresh":
        orders.run_denormalized_refresh(spark, a.stored, a.changes, a.lines, a.parts, a.output, a.format)
    elif a.job == "colour-train":
        colour.run_colour_classifier(spark, a.input, a.model, "lab" if a.lab else "rgb").show()
    elif a.job == "colour-predict":
        colour.run_colour_predictions(spark, a.model, a.input, a.output)
    elif a.job == "tmax-train":
        tmax.run_tmax_train(spark, a.input, a.model, a.kind).show()
    elif a.job == "tmax-forecast":
        tmax.run_tmax_forecast(spark, a.model, a.input, a.output)
    elif a.job == "tmax-evaluate":
        tmax.run_tmax_evaluate(spark, a.model, a.input).show()
    elif a.job == "tmax-predict-one":
        model = PipelineModel.load(a.model)
        day = dt.date.fromisoformat(a.date)
        forecast_station(spark, model, a.station, day, a.latitude, a.longitude, a.elevation, a.tmax).show()
    elif a.job == "stream-regression":
        if a.kafka:
            messages = stream_sources.kafka_messages(spark, a.kafka[0], a.kafka[1])
        else:
            messages = stream_sources.message_files(spark, a.folder)
        run_stream_regression(messages, a.checkpoint, a.result, a.timeout, until_drained=a.timeout is None).show()
    elif a.job == "log-ingest-stream":
        lines = stream_sources.log_files(spark, a.input)
        run_log_ingest_stream(lines, a.table, a.checkpoint, a.timeout, until_drained=a.timeout is None)
    elif a.job == "log-traffic-stream":
        lines = stream_sources.log_files(spark, a.input)
        run_live_traffic(lines, a.checkpoint, a.result, a.timeout, until_drained=a.timeout is None).show()


if __name__ == "__main__":
    main()
