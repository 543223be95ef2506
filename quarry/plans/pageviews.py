"""Page-view jobs over the ``pagecounts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pageviews as ops
from quarry.sources import readers, sinks, tables

# Top-k depth of the per-hour ranking report.
TOP_K = 10


def _pagecounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "pagecounts")


def hourly_max_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, views): the largest view count of an English page per hour, main and special pages left out."""
    return ops.hourly_max_views(_pagecounts(spark, data_dir))


def hourly_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, title, views): the single most viewed English page per hour; ties go to the smallest title."""
    return ops.hourly_top_page(_pagecounts(spark, data_dir))


def hourly_top_pages_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, title, views): every English page tied for the most views in its hour."""
    return ops.hourly_top_pages_with_ties(_pagecounts(spark, data_dir))


def hourly_top_pages_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, title, views, rank): English pages ranked in the top 10 of their hour, ties kept."""
    return ops.hourly_top_pages_k(_pagecounts(spark, data_dir), TOP_K)


def hourly_language_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, language, pages, views, bytes): rows and summed views and bytes per hour and project, every page included."""
    return ops.hourly_language_views(_pagecounts(spark, data_dir))


def page_total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """(language, title, hours, views): hours with a row and total views per page, most viewed first."""
    return ops.page_total_views(_pagecounts(spark, data_dir))


def daily_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, title, views, rise, rank): the 10 English pages per day whose views rose most since the day before."""
    return ops.daily_trending_pages(_pagecounts(spark, data_dir), TOP_K)


_ENGLISH_PAGES = r"""
WITH pages AS (
    SELECT regexp_extract(file_name, '(\d{8}-\d{2})', 1) AS hour, title, views
    FROM pagecounts
    WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
      AND views IS NOT NULL
)
"""

HOURLY_MAX_VIEWS_SQL = _ENGLISH_PAGES + """
SELECT hour, max(views) AS views FROM pages GROUP BY hour
"""

HOURLY_TOP_PAGE_SQL = _ENGLISH_PAGES + """
SELECT hour, title, views FROM pages
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY views DESC, title ASC) = 1
"""

HOURLY_TOP_PAGES_WITH_TIES_SQL = _ENGLISH_PAGES + """
SELECT hour, title, views FROM pages
QUALIFY rank() OVER (PARTITION BY hour ORDER BY views DESC) = 1
"""

HOURLY_TOP_PAGES_K_SQL = _ENGLISH_PAGES + f"""
SELECT hour, title, views, CAST(rank() OVER (PARTITION BY hour ORDER BY views DESC) AS INTEGER) AS rank
FROM pages
QUALIFY rank() OVER (PARTITION BY hour ORDER BY views DESC) <= {TOP_K}
"""

HOURLY_LANGUAGE_VIEWS_SQL = r"""
SELECT regexp_extract(file_name, '(\d{8}-\d{2})', 1) AS hour, language,
       count(*) AS pages, CAST(sum(views) AS BIGINT) AS views, CAST(sum(bytes) AS BIGINT) AS bytes
FROM pagecounts
GROUP BY 1, 2
"""

PAGE_TOTAL_VIEWS_SQL = r"""
SELECT language, title, count(DISTINCT regexp_extract(file_name, '(\d{8}-\d{2})', 1)) AS hours,
       CAST(sum(views) AS BIGINT) AS views
FROM pagecounts
GROUP BY language, title
ORDER BY views DESC NULLS LAST
"""

DAILY_TRENDING_PAGES_SQL = _ENGLISH_PAGES + f""",
totals AS (
    SELECT CAST(strptime(substr(hour, 1, 8), '%Y%m%d') AS DATE) AS day, title, CAST(sum(views) AS BIGINT) AS views
    FROM pages GROUP BY 1, 2
),
rises AS (
    SELECT t.day, t.title, t.views, t.views - coalesce(b.views, 0) AS rise
    FROM totals t LEFT JOIN totals b ON b.title = t.title AND b.day = t.day - 1
    WHERE t.day - 1 IN (SELECT day FROM totals)
)
SELECT day, title, views, rise, CAST(rank() OVER (PARTITION BY day ORDER BY rise DESC) AS INTEGER) AS rank
FROM rises WHERE rise > 0
QUALIFY rank() OVER (PARTITION BY day ORDER BY rise DESC) <= {TOP_K}
"""


def run_hourly_max_views(spark: SparkSession, in_path: str, out_path: str) -> None:
    """Page-count files in (hour from each file name); one 'hour views' line per
    hour out."""
    best = ops.hourly_max_views(readers.read_pagecount_files(spark, in_path))
    sinks.write_text_lines(best, F.concat_ws(" ", "hour", F.col("views").cast("string")), out_path, order_by=["hour"])


def run_hourly_top_page(spark: SparkSession, in_path: str, out_path: str) -> None:
    """Page-count files in; one JSON record per hour out, sorted by hour."""
    sinks.write_json(ops.hourly_top_page(readers.read_pagecount_files(spark, in_path)), out_path, order_by=["hour"])


def run_hourly_top_pages_with_ties(spark: SparkSession, in_path: str, out_path: str) -> None:
    """Space-delimited page-count files read with quoting off, hour from each
    file name; JSON out sorted by hour, then title."""
    ties = ops.hourly_top_pages_with_ties(readers.read_pagecount_files(spark, in_path))
    sinks.write_json(ties, out_path, order_by=["hour", "title"])
