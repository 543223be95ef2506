"""Keyed tables kept current from a change feed.

Parquet files cannot be updated in place, so applying changes produces a new
snapshot: rows whose key changed are replaced by their latest change, keys
whose latest change is a delete disappear, and everything else is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import shared_dir

# Largest number of changed keys sent to every worker; beyond it the base
# table is shuffled to meet the changes.
MAX_BROADCAST_KEYS = 2_000_000


def latest_per_key(changes: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]) -> DataFrame:
    """For each key, the values of ``columns`` in the change with the largest
    ``version``.  A max over a struct led by the version is an aggregate with a
    map-side partial step, so a key changed many times costs one row per task
    in the shuffle.  Changes sharing a version for one key must be copies."""
    keys = list(keys)
    rest = [c for c in columns if c not in keys and c != version]
    best = F.max(F.struct(version, *rest)).alias("_c")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_c.{c}").alias(c) for c in rest])


def changed_keys(
    latest: DataFrame, keys: Sequence[str], max_broadcast: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """``latest`` materialized in the shared checkpoint folder, and its key
    columns, marked for broadcast when there are at most ``max_broadcast`` of
    them, so large tables are filtered against the keys where they are read."""
    shared_dir(latest.sparkSession)
    latest = latest.checkpoint(eager=True)
    key_df = latest.select(*keys)
    if latest.count() <= max_broadcast:
        key_df = F.broadcast(key_df)
    return latest, key_df


def keyed_upsert(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: str,
    op: str | None = None,
    delete: str = "D",
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """The base table after applying ``changes``: per key the change with the
    largest ``version`` wins; when ``op`` names a column, a winning change
    whose op equals ``delete`` removes the key; otherwise the change's values
    replace (or add) the row.  Base rows of unchanged keys are kept as they
    are.  Applying the same changes twice gives the same table."""
    keys = list(keys)
    columns = base.columns
    carried = [*columns, *([op] if op else [])]
    latest = latest_per_key(changes.select(*dict.fromkeys([*carried, version])), keys, version, carried)
    latest, key_df = changed_keys(latest, keys, max_broadcast)
    kept = base.join(key_df, keys, "left_anti")
    winners = latest.where(F.col(op) != delete) if op else latest
    return kept.unionByName(winners.select(*columns))
