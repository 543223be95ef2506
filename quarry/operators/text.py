"""Word counts over text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import words


def word_count(lines: DataFrame, column: str = "value", partitions: int | None = None) -> DataFrame:
    """(word, count) over every token of ``column``: lower-cased, split on ASCII
    punctuation and white space, empty tokens dropped.  Null texts add nothing.

    The count is a hash aggregate with a map-side partial step, so a very
    frequent word is combined inside each task before the shuffle.  Pass
    ``partitions`` to rebalance unsplittable (gzip) input before tokenizing.
    """
    src = lines.repartition(partitions) if partitions else lines
    tokens = src.select(F.explode(words(F.col(column))).alias("word")).where(F.col("word") != "")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_line(counts: DataFrame) -> Column:
    """The printable line 'word count'."""
    return F.concat_ws(" ", counts["word"], counts["count"].cast("string"))
