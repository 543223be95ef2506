"""Order jobs over ``order_headers``, ``order_lines``, ``part_catalog`` and
``order_changes``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import orders as ops
from quarry.sources import readers, sinks, tables
from quarry.sources.schemas import ORDER_COLUMNS
from quarry.workspace import fresh_path

# Order keys of the printed report; 9 is absent from the orders, so it shows
# that a missing key gives no line.
REPORT_KEYS = (1, 2, 3, 5, 8, 9)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.load(spark, data_dir, name)


def store_orders_parts(orders_parts: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write the orders-with-part-names table keyed (range-partitioned and
    sorted) by orderkey, replacing earlier contents."""
    sinks.write_keyed_table(orders_parts, path, ["orderkey"], fmt, **options)


def order_parts_report(spark: SparkSession, data_dir: str, keys: Iterable[int] = REPORT_KEYS) -> DataFrame:
    """(orderkey, totalprice, part_names, line): the printable report of the listed orders with their part names."""
    return ops.order_parts_report(
        _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_lines"), _t(spark, data_dir, "part_catalog"), keys
    )


def _denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_denormalize(
        _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_lines"), _t(spark, data_dir, "part_catalog")
    )


def orders_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the orders-with-part-names table; return the stored table."""
    path = fresh_path(spark, "orders-parts")
    store_orders_parts(_denormalized(spark, data_dir), path)
    return readers.read_table(spark, path)


def order_lookup_denormalized(spark: SparkSession, data_dir: str, keys: Iterable[int] = REPORT_KEYS) -> DataFrame:
    """The report for ``keys`` read from a freshly stored orders-with-part-names table."""
    return ops.order_lookup(orders_denormalize(spark, data_dir), keys)


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and store the result as a new snapshot."""
    path = fresh_path(spark, "orders-snapshot")
    upserted = ops.order_upsert(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_changes"))
    sinks.write_keyed_table(upserted, path, ["orderkey"])
    return readers.read_table(spark, path)


def denormalized_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored orders-with-part-names table from the change feed and
    store the result as a new snapshot."""
    stored = orders_denormalize(spark, data_dir)
    refreshed = ops.denormalized_refresh(
        stored, _t(spark, data_dir, "order_changes"), _t(spark, data_dir, "order_lines"), _t(spark, data_dir, "part_catalog")
    )
    path = fresh_path(spark, "orders-parts")
    store_orders_parts(refreshed, path)
    return readers.read_table(spark, path)


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """(part_a, part_b, name_a, name_b, orders, lift): pairs of parts that five or more orders hold together."""
    return ops.parts_bought_together(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "part_catalog"))


def order_lines_as_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """(orderkey, linenumber, shipdate, change_seq, custkey, orderstatus, totalprice, order_priority): every line
    with its order as it stood on the day the line shipped."""
    return ops.lines_as_shipped(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_changes"))


ORDER_LINES_AS_SHIPPED_SQL = """
WITH lines AS (SELECT *, row_number() OVER () AS id FROM order_lines),
changes AS (SELECT DISTINCT ON (change_seq) * FROM order_changes),
deciding AS (
    SELECT l.id, max(c.change_seq) AS change_seq
    FROM lines l JOIN changes c ON c.orderkey = l.orderkey AND CAST(c.changed_at AS DATE) <= l.shipdate
    GROUP BY l.id
),
shown AS (
    SELECT change_seq, custkey, orderstatus, totalprice, order_priority FROM changes WHERE op = 'U'
    UNION ALL
    SELECT change_seq, NULL, NULL, NULL, NULL FROM changes WHERE op <> 'U'
)
SELECT l.orderkey, l.linenumber, l.shipdate, d.change_seq,
       CASE WHEN d.id IS NULL THEN h.custkey ELSE s.custkey END AS custkey,
       CASE WHEN d.id IS NULL THEN h.orderstatus ELSE s.orderstatus END AS orderstatus,
       CASE WHEN d.id IS NULL THEN h.totalprice ELSE s.totalprice END AS totalprice,
       CASE WHEN d.id IS NULL THEN h.order_priority ELSE s.order_priority END AS order_priority
FROM lines l
LEFT JOIN deciding d ON d.id = l.id
LEFT JOIN shown s ON s.change_seq = d.change_seq
LEFT JOIN order_headers h ON h.orderkey = l.orderkey
"""


PARTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT DISTINCT orderkey, partkey, name FROM order_lines JOIN part_catalog USING (partkey)
),
parts AS (SELECT partkey, count(*) AS n FROM baskets GROUP BY partkey)
SELECT a.partkey AS part_a, b.partkey AS part_b, a.name AS name_a, b.name AS name_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT orderkey) FROM baskets) / (any_value(p.n) * any_value(q.n)) AS lift
FROM baskets a JOIN baskets b ON a.orderkey = b.orderkey AND a.partkey < b.partkey
JOIN parts p ON p.partkey = a.partkey JOIN parts q ON q.partkey = b.partkey
GROUP BY ALL HAVING count(*) >= 5
"""

_KEYS = ", ".join(str(k) for k in REPORT_KEYS)
_COLS = ", ".join(ORDER_COLUMNS)

_NAMES = """
names AS (
    SELECT l.orderkey, list_sort(list(DISTINCT p.name)) AS part_names
    FROM {lines} l JOIN part_catalog p ON l.partkey = p.partkey
    GROUP BY l.orderkey
)
"""

_REPORT = """
SELECT h.orderkey, h.totalprice, n.part_names,
       'Order #' || h.orderkey || ' $' || CAST(h.totalprice AS VARCHAR) || ': ' || array_to_string(n.part_names, ', ') AS line
FROM order_headers h JOIN names n ON h.orderkey = n.orderkey
"""

ORDER_PARTS_REPORT_SQL = (
    "WITH "
    + _NAMES.format(lines=f"(SELECT * FROM order_lines WHERE orderkey IN ({_KEYS}))")
    + _REPORT
    + f"WHERE h.orderkey IN ({_KEYS})"
)

ORDERS_DENORMALIZE_SQL = (
    "WITH "
    + _NAMES.format(lines="order_lines")
    + f"SELECT h.{_COLS.replace(', ', ', h.')}, n.part_names FROM order_headers h JOIN names n ON h.orderkey = n.orderkey"
)

_UPSERT = f"""
changes AS (SELECT DISTINCT * FROM order_changes),
latest AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY orderkey ORDER BY change_seq DESC) = 1),
upserted AS (
    SELECT {_COLS} FROM order_headers WHERE orderkey NOT IN (SELECT orderkey FROM latest)
    UNION ALL
    SELECT {_COLS} FROM latest WHERE op = 'U'
)
"""

ORDER_UPSERT_SQL = "WITH " + _UPSERT + "SELECT * FROM upserted"

DENORMALIZED_REFRESH_SQL = (
    "WITH "
    + _UPSERT
    + ", "
    + _NAMES.format(lines="order_lines")
    + f"SELECT u.{_COLS.replace(', ', ', u.')}, n.part_names FROM upserted u JOIN names n ON u.orderkey = n.orderkey"
)


def run_order_report(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    parts_path: str,
    out_path: str,
    keys: Iterable[int],
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Stored orders, lines and parts in; the report lines for ``keys`` out as
    text sorted by orderkey.  ``fmt`` and ``options`` name the data source of
    the stored tables, here and in the jobs below."""
    stored = [readers.read_table(spark, path, fmt=fmt, **options) for path in (orders_path, lines_path, parts_path)]
    sinks.write_text_lines(ops.order_parts_report(*stored, keys), "line", out_path, order_by=["orderkey"])


def run_order_lookup(
    spark: SparkSession, orders_parts_path: str, out_path: str, keys: Iterable[int], fmt: str = "parquet", **options: str
) -> None:
    """The stored orders-with-part-names table in; report lines for ``keys`` out."""
    report = ops.order_lookup(readers.read_table(spark, orders_parts_path, fmt=fmt, **options), keys)
    sinks.write_text_lines(report, "line", out_path, order_by=["orderkey"])


def _new_snapshot(out_path: str, *inputs: str) -> None:
    """Refuse to write a snapshot over a table the job reads."""
    out = out_path.rstrip("/")
    if any(out == p.rstrip("/") for p in inputs):
        raise ValueError(f"{out_path} is an input of this job; write the new snapshot elsewhere")


def run_orders_denormalize(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    parts_path: str,
    out_path: str,
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Stored orders, lines and parts in; the orders-with-part-names table out,
    keyed by orderkey, replacing earlier contents."""
    inputs = (orders_path, lines_path, parts_path)
    _new_snapshot(out_path, *inputs)
    stored = [readers.read_table(spark, path, fmt=fmt, **options) for path in inputs]
    store_orders_parts(ops.orders_denormalize(*stored), out_path, fmt, **options)


def run_order_upsert(
    spark: SparkSession, orders_path: str, changes_path: str, out_path: str, fmt: str = "parquet", **options: str
) -> None:
    """The orders table and its change feed in; the upserted orders out as a
    new snapshot at ``out_path``, which must differ from the input."""
    inputs = (orders_path, changes_path)
    _new_snapshot(out_path, *inputs)
    stored = [readers.read_table(spark, path, fmt=fmt, **options) for path in inputs]
    sinks.write_keyed_table(ops.order_upsert(*stored), out_path, ["orderkey"], fmt, **options)


def run_denormalized_refresh(
    spark: SparkSession,
    stored_path: str,
    changes_path: str,
    lines_path: str,
    parts_path: str,
    out_path: str,
    fmt: str = "parquet",
    **options: str,
) -> None:
    """The stored orders-with-part-names table and the change feed in; the
    refreshed table out as a new snapshot at ``out_path``."""
    inputs = (stored_path, changes_path, lines_path, parts_path)
    _new_snapshot(out_path, *inputs)
    stored = [readers.read_table(spark, path, fmt=fmt, **options) for path in inputs]
    store_orders_parts(ops.denormalized_refresh(*stored), out_path, fmt, **options)
