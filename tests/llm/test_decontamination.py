"""Benchmark passages against a brute-force search. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tracelens.llm.decontamination import benchmark_passages, contamination_report
from tracelens.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        seq = words(item_text)
        size = min(window, len(seq))
        for i in range(len(seq) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == seq[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(
        hit
    ) and 20 * len(hit) >= len(own)


def test_suffix_order_and_search_match_brute_force():
    rng = np.random.default_rng(1)
    for size, alphabet in ((1, 1), (50, 1), (300, 3), (2000, 40)):
        text = rng.integers(1, alphabet + 1, size)
        tail = text.tolist()
        assert suffix_order(text).tolist() == sorted(range(size), key=lambda i: tail[i:])
        index = FMIndex(text)
        patterns = np.array([tail[i : i + 3] for i in range(0, size - 2, 7)] + [[99, 1, 1]])
        if size < 3:
            continue
        which, positions = index.locate(patterns)
        got = sorted(zip(which.tolist(), positions.tolist()))
        assert got == [
            (k, i) for k, p in enumerate(patterns.tolist()) for i in range(size - 2) if tail[i : i + 3] == p
        ]


@pytest.fixture
def made_up_root(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["alpha", "BETA", "gamma", "délta", "e5", "zeta"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 12, 13, 14, 40])))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "?!"), (15, items[5][1]), (15, items[5][1])]
    docs = [(i, "-".join(rng.choices(vocabulary + ["other"] * 2, k=rng.choice([0, 3, 30, 300])))) for i in range(60)]
    docs += [(100 + i, "x " * 50 + (t or "") + ", tail") for i, t in items]
    docs += [(200, None), (201, ""), (202, items[5][1]), (203, items[5][1]), (204, "中文 " * 40)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), docs, items


def test_report_matches_brute_force(spark, made_up_root):
    root, docs, items = made_up_root
    got = sorted(tuple(r) for r in contamination_report(spark, root).collect())
    assert got == sorted((i, *brute(t, items)) for i, t in docs)


def test_blocks_of_the_benchmark_give_the_same_spans(spark, made_up_root):
    _, docs, items = made_up_root
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = benchmark_passages(documents, benchmark).collect()
    blocks = benchmark_passages(documents, benchmark, block_chars=200).collect()
    assert sorted(map(str, whole)) == sorted(map(str, blocks))
    for row in whole:
        for span in row.benchmark_passages.spans:
            cut = row.text[span.start : span.end]
            assert words(cut) == words(row.text)[span.first_word : span.end_word]


def test_empty_tables_and_clashing_columns(spark):
    documents = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id long, text string, benchmark_passages int, items string")
    empty = spark.createDataFrame([], "item_id long, text string")
    row = benchmark_passages(documents, empty).first()
    assert row["items"] == "x" and row.benchmark_passages.n_words == 2 and row.benchmark_passages.spans == []
    assert benchmark_passages(documents.limit(0), empty).count() == 0
