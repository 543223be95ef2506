"""Language identification with a string kernel.

Two texts are alike if they contain the same short byte sequences: the kernel
is the number of distinct 1- to 3-byte sequences that both contain, divided by
the geometric mean of their numbers (a blended-spectrum presence kernel).  A
bounded set of landmark texts spans the kernel's space (Nyström), and one ridge
regression per language is fitted there.  A text's scores are then a product of
two matrices, worked out for a few hundred texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.sources import tables

#: Places of the presence vector: 2^14, into which the byte sequences are hashed.
PLACES = 1 << 14
#: Texts whose vectors are multiplied with the landmarks at once.
BLOCK = 256
UNKNOWN = "und"
#: Texts with a lower score are in none of the languages; the shortest clean ones have 0.15 and more.
LEAST_SCORE = 0.05
#: How many times the training rows are ranked of each language, so that enough are among them.
SPARE = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[48:58] = 48


@dataclass(frozen=True)
class LanguageModel:
    """Landmark vectors (places by landmarks), their sequence counts and each language's weights."""

    languages: list[str]
    landmarks: np.ndarray
    norms: np.ndarray
    weights: np.ndarray


def presence(items: list[bytes]) -> np.ndarray:
    """Which hashed byte sequences each text contains; A-Z count as lower case and all digits as one."""
    data, starts = flat.join(items)
    low = _LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(items), dtype=np.int64) * PLACES, np.diff(starts))
    seen = np.zeros(len(items) * PLACES, bool)
    code = low
    for size in (1, 2, 3):
        if size > 1:
            code = code[:-1] * np.uint32(257) + low[size - 1 :]
        at = row[: len(code)] + ((code * np.uint32(0x9E3779B1)) >> np.uint32(18))
        seen[at[row[: len(code)] == row[size - 1 :]] if size > 1 else at] = True
    return seen.reshape(len(items), PLACES)


def _kernel(seen: np.ndarray, landmarks: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (seen.astype(np.float32) @ landmarks) / np.sqrt(np.maximum(seen.sum(1), 1)[:, None] * norms).astype(np.float32)


def fit(labelled: DataFrame, per_language: int = 400, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Fit on (doc_id, text, lang) rows; rows with null text or lang are left out.

    Of each language, the `per_language` rows with the smallest hashed ids are
    used, whole texts.  They reach the driver as presence vectors of 2 KB,
    however long the texts are, and the landmarks are drawn evenly from them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, rows=BLOCK):
            bits = np.packbits(presence(flat.texts(batch)), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.tobytes() for x in bits], pa.binary())], ["lang", "bits"])

    known = labelled.filter("text is not null and lang is not null")
    # Hashed ids are spread evenly, so a language's rows say under which value its smallest lie.
    # Only those few are ranked, however many rows one language has.
    ids = known.select("doc_id", "lang", F.xxhash64(F.col("doc_id").cast("string")).alias("hashed"))
    share = (SPARE * per_language + 100) / F.col("rows")
    low = ids.join(F.broadcast(ids.groupBy("lang").agg(F.count("*").alias("rows"))), "lang").filter(F.col("hashed") / 2.0**64 + 0.5 <= share)
    order = Window.partitionBy("lang").orderBy("hashed", "doc_id")
    chosen = low.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = sample.mapInArrow(run, "lang string, bits binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((PLACES, 1), np.float32), np.ones(1), np.zeros((1, 0)))
    rows.sort()
    names = sorted({r.lang for r in rows})
    seen = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(bool)
    marks = seen[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    columns, norms = np.ascontiguousarray(marks.T.astype(np.float32)), np.maximum(marks.sum(1), 1).astype(np.float64)
    values, vectors = np.linalg.eigh(_kernel(marks, columns, norms).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    points = _kernel(seen, columns, norms) @ root
    wanted = np.array([[r.lang == name for name in names] for r in rows], float)
    solved = np.linalg.solve(points.T @ points + ridge * len(rows) * np.eye(points.shape[1]), points.T @ wanted)
    return LanguageModel(names, columns, norms, root @ solved)


def lettered(items: list[bytes]) -> np.ndarray:
    """Which texts have a letter."""
    return np.array([any(map(str.isalpha, x.decode("utf-8", "replace"))) for x in items], bool)


def predict(model: LanguageModel, items: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The best language of each text and its score from 0 to 1; `und` and 0 without a letter or a fitted language."""
    letters = lettered(items)
    if not model.languages:
        return [UNKNOWN] * len(items), np.zeros(len(items))
    scores = _kernel(presence(items), model.landmarks, model.norms) @ model.weights
    best = [model.languages[i] if ok else UNKNOWN for i, ok in zip(scores.argmax(1), letters)]
    return best, np.where(letters, scores.max(1).clip(0, 1), 0.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its text alone.

    A null text, or one without a letter, gets `und` and score 0.  Whole texts
    are read; other columns are ignored.  Repeated rows are judged one by one,
    and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, rows=BLOCK):
            best, scores = predict(model, flat.texts(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = LEAST_SCORE) -> DataFrame:
    """The documents in a language that the model knows, with all their columns; it names the language where `lang` is null.

    Documents without a letter go, and so do those whose best score is under
    `least`, such as texts in other scripts.  If the model has no language, all
    documents with a letter stay as they are.  Repeated rows are judged one by
    one, and an empty table stays empty.
    """
    at = docs.columns.index("lang") if "lang" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, rows=BLOCK):
            items, columns = flat.texts(batch), batch.columns
            if not model.languages:
                yield batch.filter(pa.array(lettered(items)))
                continue
            best, scores = predict(model, items)
            if at is not None:
                columns[at] = pc.coalesce(columns[at], pa.array(best, columns[at].type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)


def training_rows(docs: DataFrame) -> DataFrame:
    """Three of four documents, told by a checksum of doc_id; the others are held out for measuring."""
    return docs.filter(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def documents_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled rows that aren't held out."""
    docs = tables.load(spark, sf_dir, "documents")
    found = identify(docs, fit(training_rows(docs)))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
