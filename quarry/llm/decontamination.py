"""Removal of benchmark passages from training text.

Every run of `size` words of a benchmark item is a window.  The distinct
windows are broadcast as a hash set, keyed by codes of their halves.  Documents
are probed at steps so chosen that each window in them holds a whole probe, and
each hit is verified word by word.
All of it is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import tables

#: What stands between words once A-Z are lower-cased; words are digits, letters a-z and everything beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word in a text as it is, and whatever stands before it.
SPACED_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Seeds of benchmark windows up to which they are broadcast (about 200 bytes each); more are joined by their codes.
BROADCAST_SEEDS = 500_000


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    parts = F.split(F.translate(text, UPPER, LOWER), GAP)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _seed(length: int) -> tuple[int, int]:
    """Words in a seed of a window, and the step at which documents are probed: every window holds a whole probe."""
    size = (length + 1) // 2
    return size, length - size + 1


def _probes(words: str, length: int) -> Column:
    """(at, length, code) for each place of a document that is probed for windows of this length."""
    size, step = _seed(length)
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)), F.lit(step))
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, at, size)).alias("code")))


def _part(size: int) -> Callable[[Column], Column]:
    return lambda i: F.struct(i.alias("offset"), F.xxhash64(F.slice("window", i + 1, size)).alias("code"))


def _seeds(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """(code, window_length, offset, window, items): every part of each window that a probe may meet."""
    parts = F.lit(None)
    for length in lengths:
        size, step = _seed(length)
        found = F.transform(F.sequence(F.lit(0), F.lit(step - 1)), _part(size))
        parts = F.when(F.col("length") == length, found).otherwise(parts)
    return windows.withColumn("part", F.explode_outer(parts)).select("part.code", F.col("length").alias("window_length"), "part.offset", "window", "items")


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(length, window, items): the distinct windows of the items and the ids of the items with each.

    An item of fewer than `size` words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.slice("words", at, length))
    found = items.select("item_id", F.explode(runs).alias("window")).groupBy("window").agg(F.collect_set("item_id").alias("items"))
    return found.select(F.size("window").alias("length"), "window", "items")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """(doc_id, n_words, hits, items) for every document.

    hits holds (at, length) for each run of words that equals a benchmark
    window, at counting words from 1; items holds the ids of the items whose
    windows occur, sorted as strings.  A null or empty text has no words and no
    hits, and a very long one is searched whole.  Rows that share a doc_id, or
    have none, count as one document.  Of the documents only doc_id and text are
    read, of the benchmark item_id and text.

    More than `broadcast_seeds` seeds are joined by a shuffle.  It moves the
    probes' codes alone, and what they meet is verified back at the documents.
    """
    windows = benchmark_windows(benchmark, size).checkpoint()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    seeds = _seeds(windows, lengths) if lengths else windows.select(F.lit(0).cast("long").alias("code"), F.lit(0).alias("window_length"), F.lit(0).alias("offset"), "window", "items")
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    # The first probe stands for the document itself: it carries the number of words where nothing hits.
    start = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("code")))
    probed = texts.select("doc_id", "words", F.size("words").alias("n_words"), F.concat(start, *[_probes("words", n) for n in lengths]).alias("probes"))
    # The array is never empty; the outer form keeps Spark from filtering on its size, which would work it out twice.
    probes = probed.select("doc_id", "words", "n_words", F.explode_outer("probes").alias("probe")).select("doc_id", "words", "n_words", F.col("probe.at").alias("place"), F.col("probe.length").alias("probe_length"), F.col("probe.code").alias("probe_code"))
    meets = (F.col("probe_code") == F.col("code")) & (F.col("probe_length") == F.col("window_length")) & (F.col("place") > 0)
    at = F.col("place") - F.col("offset")
    if seeds.count() > broadcast_seeds:
        return _verified(texts, probes.drop("words").join(seeds, meets).filter(at >= 1).withColumn("at", at))
    # Windows aren't compared in the join itself, so that words are cut out only where a seed is found.
    found = probes.join(F.broadcast(seeds), meets, "left")
    same = (at >= 1) & (F.slice("words", F.greatest(at, F.lit(1)), F.col("window_length")) == F.col("window"))
    found = found.withColumn("at", at).withColumn("length", F.col("window_length")).filter((F.col("place") == 0) | same)
    hit = F.when(F.col("place") > 0, F.struct("at", "length"))
    grouped = found.select("doc_id", "n_words", hit.alias("hit"), "items").groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("hit")).alias("hits"), F.collect_set("items").alias("items")
    )
    return grouped.withColumn("items", F.array_sort(F.array_distinct(F.flatten("items"))))


def _verified(texts: DataFrame, met: DataFrame) -> DataFrame:
    """The result of find_benchmark_passages from the windows that each document may hold, by the codes it has met."""
    maybe = met.groupBy("doc_id").agg(F.collect_set(F.struct("at", F.col("window_length").alias("length"), "window", "items")).alias("maybe"))
    there = F.filter("maybe", lambda x: F.slice("words", x["at"], x["length"]) == x["window"])
    none = F.array().cast("array<struct<at:int,length:int,window:array<string>,items:array<string>>>")
    maybe = maybe.withColumnRenamed("doc_id", "met_id")
    rows = texts.join(maybe, F.col("doc_id").eqNullSafe(F.col("met_id")), "left").select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(there, none).alias("there"))
    grouped = rows.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("there")).alias("there"))
    hits = F.array_sort(F.array_distinct(F.transform("there", lambda x: F.struct(x["at"].alias("at"), x["length"].alias("length")))))
    return grouped.select("doc_id", "n_words", hits.alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.transform("there", lambda x: x["items"])))).alias("items"))


def n_covered(hits: str) -> Column:
    """How many words the sorted (at, length) runs cover together."""

    def add(done: Column, hit: Column) -> Column:
        end = F.greatest(done["end"], hit["at"] + hit["length"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], hit["at"])).alias("n"))

    return F.aggregate(hits, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda done: done["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without any benchmark window, with all their columns; the others go."""
    found = find_benchmark_passages(docs, benchmark, size).filter(F.size("hits") > 0)
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti").select(*docs.columns)


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """All documents, with the words of benchmark windows and what stands before each of them cut from the text."""
    found = find_benchmark_passages(docs, benchmark, size).filter(F.size("hits") > 0).select(F.col("doc_id").alias("hit_id"), F.col("hits").alias("passage_hits"))
    spaced = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    cut = F.flatten(F.transform("passage_hits", lambda hit: F.sequence(hit["at"] - 1, hit["at"] + hit["length"] - 2)))
    rest = F.regexp_extract("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$", 0)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]), "left").withColumn("hit_words", F.array_distinct(cut)).withColumn("all_words", F.when(F.col("passage_hits").isNotNull(), spaced))
    kept = F.concat(F.array_join(F.filter("all_words", lambda _, i: ~F.array_contains("hit_words", i)), ""), rest)
    text = F.when(F.col("passage_hits").isNotNull(), kept).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def documents_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark table, and in which of its items."""
    found = find_benchmark_passages(tables.load(spark, sf_dir, "documents"), tables.load(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        n_covered("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
