"""Hourly page-view rankings and totals over page-count files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_one, top_with_ties
from quarry.sources.sinks import ordered

# The hour stamp inside a page-count file name: yyyyMMdd-HH.
HOUR_IN_FILE_NAME = r"(\d{8}-\d{2})"


def hour_of(file_name: Column) -> Column:
    """'yyyyMMdd-HH' from a file name such as pagecounts-20240203-140001.gz."""
    return F.regexp_extract(file_name, HOUR_IN_FILE_NAME, 1)


def _hour(pagecounts: DataFrame) -> Column:
    """The hour column when the input has one (lines stamped with their hour),
    else the hour taken from the source file name."""
    return F.col("hour") if "hour" in pagecounts.columns else hour_of(F.col("file_name"))


def with_hour(pagecounts: DataFrame) -> DataFrame:
    return pagecounts.withColumn("hour", _hour(pagecounts))


def ranked_pages(pagecounts: DataFrame, language: str = "en") -> DataFrame:
    """(hour, title, views) of pages of the given project (exact match) with a
    view count, leaving out the main page and special pages."""
    kept = pagecounts.where(
        (F.col("language") == language)
        & (F.col("title") != "Main_Page")
        & ~F.col("title").startswith("Special:")
        & F.col("views").isNotNull()
    )
    return kept.select(_hour(pagecounts).alias("hour"), "title", "views")


def hourly_max_views(pagecounts: DataFrame, language: str = "en") -> DataFrame:
    """(hour, views): the largest view count per hour."""
    return ranked_pages(pagecounts, language).groupBy("hour").agg(F.max("views").alias("views"))


def hourly_top_page(pagecounts: DataFrame, language: str = "en") -> DataFrame:
    """(hour, title, views): one winner per hour, ties to the smallest title."""
    pages = ranked_pages(pagecounts, language)
    return top_one(pages, ["hour"], [F.desc("views"), F.asc("title")])


def hourly_top_pages_with_ties(pagecounts: DataFrame, language: str = "en") -> DataFrame:
    """(hour, title, views): every page tied for the most views in its hour."""
    return top_with_ties(ranked_pages(pagecounts, language), ["hour"], [F.desc("views")])


def hourly_top_pages_k(pagecounts: DataFrame, k: int = 10, language: str = "en") -> DataFrame:
    """(hour, title, views, rank): pages ranked in the top ``k`` of their hour,
    rank = 1 + the number of pages with strictly more views; ties kept."""
    return top_with_ties(ranked_pages(pagecounts, language), ["hour"], [F.desc("views")], k, "rank")


def hourly_language_views(pagecounts: DataFrame) -> DataFrame:
    """(hour, language, pages, views, bytes) over all pages."""
    return (
        with_hour(pagecounts)
        .groupBy("hour", "language")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("views").alias("views"),
            F.sum("bytes").alias("bytes"),
        )
    )


def page_total_views(pagecounts: DataFrame) -> DataFrame:
    """(language, title, hours, views): distinct hours with a row and total
    views per page, most viewed first (nulls last)."""
    totals = (
        with_hour(pagecounts)
        .groupBy("language", "title")
        .agg(F.count_distinct("hour").alias("hours"), F.sum("views").alias("views"))
    )
    return ordered(totals, [F.desc_nulls_last("views")])


def daily_trending_pages(pagecounts: DataFrame, k: int = 10, language: str = "en") -> DataFrame:
    """(day, title, views, rise, rank): per day, the pages whose views rose most
    since the day before, ``k`` of them and all that tie with the last.  A day
    counts only if the day before has views of any page; a page without views
    on that day before rose from 0."""
    day = F.to_date(F.substring("hour", 1, 8), "yyyyMMdd")
    pages = ranked_pages(pagecounts, language).where(F.col("hour") != "")
    totals = pages.groupBy(day.alias("day"), "title").agg(F.sum("views").alias("views"))
    by_title = Window.partitionBy("title").orderBy("day")
    before = F.when(F.lag("day").over(by_title) == F.date_sub("day", 1), F.lag("views").over(by_title))
    rises = totals.withColumn("rise", F.col("views") - F.coalesce(before, F.lit(0))).where("rise > 0")
    followed = totals.select(F.date_add("day", 1).alias("day")).distinct()
    ranked = top_with_ties(rises.join(followed, "day", "left_semi"), ["day"], [F.desc("rise")], k, "rank")
    return ranked.select("day", "title", "views", "rise", "rank")
