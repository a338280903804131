"""Text quality: surface measures of each document, scored by an additive model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.additive_model import AdditiveModel
from tracelens.llm.labels import is_held_out
from tracelens.llm.storage import read_table, stored
from tracelens.llm.words import NOT_SPACE, by_slices, hashed_words, text_bytes, word_spans

#: Most labelled documents that the model learns from.
TRAINING_ROWS = 50_000

MEASURES = (
    "log_characters", "word_length", "upper_share", "digit_share", "mark_share", "full_stop_share", "non_ascii_share",
    "marked_words", "words_per_line", "repeated_next", "distinct_words", "distinct_pairs", "distinct_lines",
)
VECTOR = pa.list_(pa.float32())

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122)
_MARK = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57)) & ~np.isin(_CODES, [*b".,;:'\"-()?"])


def text_measures(texts: pa.Array) -> pa.Array:
    """One vector of ``MEASURES`` per text; those of an empty text are 0."""
    data, offsets = text_bytes(texts)
    words, word_offsets = hashed_words(texts, NOT_SPACE)
    starts, ends = word_spans(data, offsets, NOT_SPACE)
    n_bytes, n_words = np.diff(offsets), np.diff(word_offsets)

    def total(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[borders])

    def distinct(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Share of values seen for the first time in their text."""
        text_of = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        order = np.lexsort((hashes, text_of))
        h, t = hashes[order], text_of[order]
        new = np.concatenate(([True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])))[: len(h)]
        return total(new, borders) / np.maximum(np.diff(borders), 1)

    same_text = np.ones(len(words), bool)
    same_text[word_offsets[:-1][n_words > 0]] = False
    previous = np.concatenate((words[:1], words[:-1]))
    lines, line_offsets = hashed_words(texts, _CODES != 10)
    characters = total(data & 0xC0 != 0x80, offsets)
    measures = (
        np.log1p(characters),
        characters / np.maximum(n_words, 1),
        total((data >= 65) & (data <= 90), offsets) / np.maximum(total(_LETTER[data], offsets), 1),
        total((data >= 48) & (data <= 57), offsets) / np.maximum(n_bytes, 1),
        total(_MARK[data], offsets) / np.maximum(n_bytes, 1),
        total(data == 46, offsets) / np.maximum(n_words, 1),
        total(data >= 128, offsets) / np.maximum(n_bytes, 1),
        total(_MARK[data[ends - 1]], word_offsets) / np.maximum(n_words, 1),
        n_words / np.maximum(np.diff(line_offsets), 1),
        total(same_text & (words == previous), word_offsets) / np.maximum(n_words, 1),
        distinct(words, word_offsets),
        distinct(words * np.uint64(3) + previous, word_offsets),
        distinct(lines, line_offsets),
    )
    table = np.stack(measures, axis=1).astype(np.float32)
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(MEASURES), table.ravel())


def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield by_slices(text_measures, texts, VECTOR)


def measured(text: Column) -> Column:
    """The vector of ``MEASURES`` of each text; NULL counts as empty."""
    return F.arrow_udf(_measure, "array<float>").asNondeterministic()(text)


def learn_quality(examples: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to columns ``measures`` and ``label``; rows without a label are left out.

    With more than ``max_rows`` examples, those with the smallest hash of their
    measures are taken.
    """
    chosen = examples.where("label IS NOT NULL").orderBy(F.xxhash64("measures"), "label").limit(max_rows)
    rows = chosen.select("measures", "label").toPandas()
    features = np.stack(rows["measures"]) if len(rows) else np.zeros((0, len(MEASURES)))
    return AdditiveModel(features.astype(np.float64), rows["label"].to_numpy(np.float64))


def quality_score(spark: SparkSession, model: AdditiveModel, measures: Column) -> Column:
    """Probability that a document is good text."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            table = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            yield pa.array(shared.value.score(table.astype(np.float64)))

    return F.arrow_udf(score, "double").asNondeterministic()(measures)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out.

    A document labelled more than once counts once for each label.
    """
    documents = read_table(spark, root, "documents")
    table = stored(documents.select("doc_id", measured(F.col("text")).alias("measures")), "measures")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = is_held_out(F.col("doc_id"))
    model = learn_quality(table.where(~held_out).join(labels, "doc_id"))
    scored = table.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("measures")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
