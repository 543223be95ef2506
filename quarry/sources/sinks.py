"""Writers for job results.

Outputs replace the target folder (``mode='overwrite'``) unless stated.  A
stored table is sorted on its key, optionally after range partitioning on it,
so lookups by key prune files and row groups through Parquet min/max
statistics; range partitioning also spreads one hot key value over several
files instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered(df: DataFrame, order_by: Sequence) -> DataFrame:
    """``df`` globally sorted on ``order_by``, ties broken by a hash of the
    whole row.  A global sort range-partitions on its keys and one key value
    cannot be split between partitions; the hash lets the range partitioner
    cut a key that holds a large share of the rows into several tasks, while
    the order on ``order_by`` is unchanged."""
    return df.orderBy(*order_by, F.xxhash64(*[F.col(c) for c in df.columns]))


def write_text_lines(
    df: DataFrame,
    line: Column | str,
    path: str,
    order_by: Sequence[str] = (),
    compression: str | None = None,
    files: int | None = None,
) -> None:
    """One text line per row, optionally globally sorted (range-partitioned, so
    part files are in order)."""
    out = ordered(df, order_by) if order_by else df
    out = out.select((F.col(line) if isinstance(line, str) else line).alias("value"))
    if files:
        out = out.coalesce(files)
    writer = out.write.mode("overwrite").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), header: bool = False) -> None:
    """Headerless CSV, replacing the folder."""
    out = ordered(df, order_by) if order_by else df
    out.write.mode("overwrite").option("header", str(header).lower()).csv(path)


def write_json(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    compression: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """JSON lines, replacing the folder.  With ``partition_by`` each value gets
    its own sub-folder; sorting on the partition columns first keeps each
    sub-folder's rows in ``order_by`` order without an extra sort."""
    keys = list(partition_by) + list(order_by)
    out = ordered(df, keys) if keys else df
    writer = out.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_keyed_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    fmt: str = "parquet",
    mode: str = "overwrite",
    cluster: bool = True,
    **options: str,
) -> None:
    """Store rows as a table keyed by ``key``.  With ``cluster`` the rows are
    range-partitioned on the key first (one sampling pass and one shuffle), so
    each file holds a narrow key range and lookups touch few files; without
    it every output file is only sorted on the key, which needs no shuffle
    and still lets row-group statistics skip data.  ``fmt`` and ``options``
    pass to the data source, so a connector table is written with its own
    options."""
    out = df.repartitionByRange(*key) if cluster else df
    out = out.sortWithinPartitions(*key)
    writer = out.write.format(fmt).mode(mode).options(**options)
    if path:
        writer.save(path)
    else:
        writer.save()
