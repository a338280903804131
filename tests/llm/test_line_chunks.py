"""Repeated passages against a search that compares every run of words."""

import random

from pyspark.sql import functions as F

from tracelens.llm import line_chunks
from tracelens.llm.line_chunks import PASSAGE_WORDS, remove_repeated_chunks


def without_repeats(texts):
    """Texts without the words of any run of ``PASSAGE_WORDS`` that an earlier text has."""
    seen, left = set(), []
    for text in texts:
        words = text.split()
        runs = [tuple(words[i : i + PASSAGE_WORDS]) for i in range(len(words) - PASSAGE_WORDS + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + PASSAGE_WORDS)}
        seen.update(runs)
        left.append([w for i, w in enumerate(words) if i not in gone])
    return left


def test_every_repeated_passage_goes(spark):
    rng = random.Random(8)
    passages = [[f"p{k}-{rng.random():.6f}" for _ in range(rng.choice([50, 51, 55, 64, 80, 200]))] for k in range(25)]
    texts = []
    for n in range(90):
        words = []
        for _ in range(rng.choice([0, 1, 3])):
            words += [f"own{n}-{rng.random():.6f}" for _ in range(rng.choice([1, 7, 60]))] + rng.choice(passages)
        words += [f"end{n}"]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\n\n  "]) for w in words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_chunks(frame).collect()}
    assert [found[i].split() for i in range(len(texts))] == without_repeats(texts)
    assert all("￿" not in t for t in found.values())


def test_equal_hashes_of_different_texts_remove_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "hashed", lambda *values: F.lit(64).cast("bigint"))
    rows = [(k, " ".join(f"{k}-{i}" for i in range(80))) for k in range(2)]
    found = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == rows


def test_fill_goes_only_from_later_texts(spark):
    rows = [(0, "word " * 400), (1, "word " * 400), (2, "word " * 49), (None, "word " * 400)]
    found = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: rows[0][1], 1: "", 2: rows[2][1], None: rows[3][1]}


def test_no_documents_and_other_columns(spark):
    frame = spark.createDataFrame([(1, "a", "b", 2)], "doc_id long, text string, doc string, hash int")
    assert remove_repeated_chunks(frame).collect() == frame.collect()
    assert remove_repeated_chunks(frame.limit(0)).count() == 0
