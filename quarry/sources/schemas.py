"""Declared schemas of every input.  Nothing is inferred from files."""

from pyspark.sql import types as T

# The 21 fields of a community comment record, as in the public comment dumps.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("downs", T.LongType()),
        T.StructField("edited", T.StringType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("ups", T.LongType()),
    ]
)

# One line of an hourly page-count file: project, title, requests, bytes.
PAGECOUNT_SCHEMA = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Long-form daily climate readings (headerless CSV).
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
    ]
)

# Daily maximum per station, the temperature models' input.
DAILY_TMAX_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("elevation", T.FloatType()),
        T.StructField("tmax", T.FloatType()),
    ]
)

# Labelled colour samples.
COLOUR_SCHEMA = T.StructType(
    [
        T.StructField("R", T.IntegerType()),
        T.StructField("G", T.IntegerType()),
        T.StructField("B", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)

# The nine columns of an order, in stored order.
ORDER_COLUMNS = [
    "orderkey",
    "custkey",
    "orderstatus",
    "totalprice",
    "orderdate",
    "order_priority",
    "clerk",
    "ship_priority",
    "comment",
]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("orderkey", T.LongType()),
        T.StructField("custkey", T.LongType()),
        T.StructField("orderstatus", T.StringType()),
        T.StructField("totalprice", T.DecimalType(12, 2)),
        T.StructField("orderdate", T.DateType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("clerk", T.StringType()),
        T.StructField("ship_priority", T.IntegerType()),
        T.StructField("comment", T.StringType()),
    ]
)

# A stored access-log row, keyed by (host, id).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("id", T.StringType()),
    ]
)

# A message log read as a stream (the layout of a Kafka source).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
