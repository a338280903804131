"""Turns the documents table into encoded training text, stage by stage.

Each stage is a function of (spark, docs, root): it gets what its predecessor
kept, and its decisions take effect. ``root`` holds the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.decontamination import benchmark_passages, is_contaminated
from tracelens.llm.labels import is_held_out
from tracelens.llm.language import UNDETERMINED, learn_languages, predicted_language
from tracelens.llm.line_chunks import remove_repeated_chunks
from tracelens.llm.pieces import MODEL, encoded
from tracelens.llm.shingle_join import shingle_components
from tracelens.llm.storage import read_table, stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter."""
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = unused(docs, "found")
    named = docs.withColumn(found, predicted_language(spark, model, F.col("text")))
    return named.where(F.col(found)["lang"] != UNDETERMINED).drop(found)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one copy of each passage that repeats, and drop documents of which nothing else was left."""
    left = remove_repeated_chunks(docs).where(F.trim("text") != "")
    return left.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    others = shingle_components(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that carry passages of benchmark items in a twentieth of their words or more."""
    found = unused(docs, "found")
    marked = benchmark_passages(docs, read_table(spark, root, "benchmark"), output=found)
    return marked.where(~is_contaminated(F.col(found))).drop(found)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the piece ids of each text (``pieces``), and whether they decode to the same text (``exact``).

    Where the documents have such columns already, the new ones get longer names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    found = unused(docs, "found")
    new = [F.col(found)[c].alias(unused(docs, c)) for c in ("pieces", "exact")]
    return docs.withColumn(found, encoded(spark, F.col("text"), model)).select("*", *new).drop(found)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", remove_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
