"""Orders with their part names: the join report, the denormalized table,
key lookups on it, and keeping it current from a change feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.tables import changed_keys, keyed_upsert, latest_per_key
from quarry.sources.schemas import ORDER_COLUMNS
from quarry.workspace import shared_dir

# Largest number of changed order keys sent to every worker; a change feed is
# normally a small fraction of the orders.  Beyond it the jobs use shuffle joins.
MAX_BROADCAST_CHANGES = 2_000_000
# Largest number of order lines of a report's listed keys sent to every
# worker, so the part catalog is joined where it is read.
MAX_BROADCAST_REPORT_LINES = 2_000_000
# Largest part catalog sent to every worker, so all order lines are joined
# with the part names where they are read instead of being shuffled by part.
MAX_BROADCAST_PARTS = 1_000_000


def _keys(keys: Iterable[int]) -> list[int]:
    return sorted({int(k) for k in keys})


def part_names(order_lines: DataFrame, part_catalog: DataFrame, max_broadcast_parts: int = 0) -> DataFrame:
    """(orderkey, part_names): distinct names of each order's catalogued parts,
    exact text, sorted in code-point order.  Lines of unknown parts drop out
    in the inner join; collect_set is combined per task before the shuffle.
    ``order_lines`` may carry a broadcast hint, which the join keeps.  With
    ``max_broadcast_parts``, the catalog is counted and, when it has at most
    that many parts, broadcast, so the lines are not shuffled by part."""
    lines = order_lines.select("orderkey", "partkey")
    parts = part_catalog.select("partkey", "name")
    if max_broadcast_parts and parts.count() <= max_broadcast_parts:
        parts = F.broadcast(parts)
    named = lines.join(parts, "partkey")
    return named.groupBy("orderkey").agg(F.array_sort(F.collect_set("name")).alias("part_names"))


def report_line(orderkey: Column, totalprice: Column, names: Column) -> Column:
    """'Order #<key> $<price with two decimals>: <names joined by ', '>'."""
    price = totalprice.cast("decimal(38,2)").cast("string")
    return F.concat(
        F.lit("Order #"), orderkey.cast("string"), F.lit(" $"), price, F.lit(": "), F.array_join(names, ", ")
    )


def _report(df: DataFrame) -> DataFrame:
    return df.select(
        "orderkey",
        "totalprice",
        "part_names",
        report_line(F.col("orderkey"), F.col("totalprice"), F.col("part_names")).alias("line"),
    )


def listed_lines(order_lines: DataFrame, keys: Iterable[int]) -> DataFrame:
    """(orderkey, partkey) of the lines of the listed orders; the IN filter
    reaches the Parquet scan."""
    return order_lines.where(F.col("orderkey").isin(_keys(keys))).select("orderkey", "partkey")


def order_parts_report(
    order_headers: DataFrame, order_lines: DataFrame, part_catalog: DataFrame, keys: Iterable[int]
) -> DataFrame:
    """(orderkey, totalprice, part_names, line) for the listed keys.  The key
    list is applied to both orders and lines before the joins, so it reaches
    both Parquet scans as a pushed IN filter.  The few matching lines are
    materialized once and, within a checked bound, broadcast, so the part
    catalog is read in place rather than shuffled."""
    wanted = _keys(keys)
    headers = order_headers.where(F.col("orderkey").isin(wanted)).select("orderkey", "totalprice")
    shared_dir(order_lines.sparkSession)
    lines = listed_lines(order_lines, wanted).checkpoint(eager=True)
    if lines.count() <= MAX_BROADCAST_REPORT_LINES:
        lines = F.broadcast(lines)
    return _report(headers.join(part_names(lines, part_catalog), "orderkey"))


def orders_denormalize(order_headers: DataFrame, order_lines: DataFrame, part_catalog: DataFrame) -> DataFrame:
    """The nine order columns plus part_names, for orders with at least one
    catalogued part.  A catalog within MAX_BROADCAST_PARTS is broadcast to
    the order lines; the names are grouped by orderkey, so the join with the
    orders reuses that partitioning and shuffles only the orders."""
    names = part_names(order_lines, part_catalog, MAX_BROADCAST_PARTS)
    return order_headers.select(*ORDER_COLUMNS).join(names, "orderkey")


def order_lookup(orders_parts: DataFrame, keys: Iterable[int]) -> DataFrame:
    """The report for the listed keys from the stored orders-with-part-names
    table, with no join; the IN filter prunes files and row groups of the
    key-sorted table."""
    return _report(orders_parts.where(F.col("orderkey").isin(_keys(keys))))


def latest_changes(order_changes: DataFrame) -> DataFrame:
    """(orderkey, op, nine order columns) of each key's change with the largest
    change_seq.  Redelivered copies share a change_seq and are identical."""
    return latest_per_key(order_changes, ["orderkey"], "change_seq", [*ORDER_COLUMNS, "op"]).select(
        "orderkey", "op", *[c for c in ORDER_COLUMNS if c != "orderkey"]
    )


def order_upsert(base: DataFrame, order_changes: DataFrame, max_broadcast: int = MAX_BROADCAST_CHANGES) -> DataFrame:
    """Apply the change feed: the latest change per key wins, 'U' replaces or
    adds the order and 'D' removes it; untouched keys keep their base row.
    The base table is not shuffled while the changed keys fit a broadcast."""
    return keyed_upsert(
        base.select(*ORDER_COLUMNS), order_changes, ["orderkey"], "change_seq", op="op", max_broadcast=max_broadcast
    )


def denormalized_refresh(
    orders_parts: DataFrame,
    order_changes: DataFrame,
    order_lines: DataFrame,
    part_catalog: DataFrame,
    max_broadcast: int = MAX_BROADCAST_CHANGES,
) -> DataFrame:
    """Bring a stored orders-with-part-names table up to date: rows of changed
    keys are dropped, and upserted orders are re-joined with the part names of
    their own lines only.  While the changed keys fit a broadcast, neither
    the stored table nor the order lines are shuffled: both are filtered
    against the broadcast keys where they are read.  Equals
    orders_denormalize over order_upsert."""
    latest, keys = changed_keys(latest_changes(order_changes), ["orderkey"], max_broadcast)
    kept = orders_parts.select(*ORDER_COLUMNS, "part_names").join(keys, "orderkey", "left_anti")
    upserts = latest.where(F.col("op") == "U").select(*ORDER_COLUMNS)
    lines = order_lines.join(keys, "orderkey", "left_semi")
    fresh = upserts.join(part_names(lines, part_catalog, MAX_BROADCAST_PARTS), "orderkey")
    return kept.unionByName(fresh)


def parts_bought_together(lines: DataFrame, parts: DataFrame, min_orders: int = 5) -> DataFrame:
    """(part_a, part_b, name_a, name_b, orders, lift): pairs of catalog parts
    that at least ``min_orders`` orders hold together.  lift is how many times
    more often that is than by chance.  Parts in too few orders can't form such
    a pair and are left out before the orders are joined with themselves."""
    names = parts.select("partkey", "name")
    baskets = lines.select("orderkey", "partkey").distinct().join(names.select("partkey"), "partkey", "left_semi")
    total = baskets.agg(F.count_distinct("orderkey")).scalar()
    common = baskets.groupBy("partkey").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    items = baskets.join(common.select("partkey"), "partkey", "left_semi")
    first = items.select("orderkey", F.col("partkey").alias("part_a"))
    second = items.select("orderkey", F.col("partkey").alias("part_b"))
    pairs = first.join(second, "orderkey").where(F.col("part_a") < F.col("part_b"))
    frequent = pairs.groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    about = common.join(names, "partkey")
    for side in ("a", "b"):
        own = about.select(F.col("partkey").alias(f"part_{side}"), F.col("name").alias(f"name_{side}"), F.col("n").alias(f"n_{side}"))
        frequent = frequent.join(own, f"part_{side}")
    lift = F.col("orders") * total.cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return frequent.select("part_a", "part_b", "name_a", "name_b", "orders", lift.alias("lift"))


def lines_as_shipped(order_lines: DataFrame, order_headers: DataFrame, order_changes: DataFrame) -> DataFrame:
    """(orderkey, linenumber, shipdate, change_seq, custkey, orderstatus,
    totalprice, order_priority): every line with its order as it stood at the
    end of the day the line shipped.

    Of the changes dated up to that day the one with the largest change_seq
    decides: its values, nulls included, or nulls after a delete.  Without one
    the stored order does.  Only each day's last change of an order can decide,
    so an order's changes fit one short array, and a line picks its own from
    there: the lines are joined by key alone, with no range join."""
    state = ["custkey", "orderstatus", "totalprice", "order_priority"]
    day = F.to_date("changed_at").alias("day")
    daily = order_changes.groupBy("orderkey", day).agg(F.max(F.struct("change_seq", "op", *state)).alias("change"))
    changes = daily.groupBy("orderkey").agg(F.collect_list(F.struct("day", "change")).alias("changes"))
    stored = order_headers.select("orderkey", F.struct(*state).alias("stored"))
    up_to_ship_date = F.filter("changes", lambda c: c["day"] <= F.col("shipdate"))
    last = F.array_max(F.transform(up_to_ship_date, lambda c: c["change"])).alias("last")
    lines = order_lines.select("orderkey", "linenumber", "shipdate").join(changes, "orderkey", "left").join(stored, "orderkey", "left")
    lines = lines.select("orderkey", "linenumber", "shipdate", "stored", last)
    changed = F.when(F.col("last.op") == "U", F.struct(*[F.col(f"last.{c}").alias(c) for c in state]))
    shown = F.when(F.col("last").isNull(), F.col("stored")).otherwise(changed).alias("shown")
    return lines.select("orderkey", "linenumber", "shipdate", "last.change_seq", shown).select("orderkey", "linenumber", "shipdate", "change_seq", "shown.*")
