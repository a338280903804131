"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections one by one would split tokens at their borders and count too
many. Here the document is encoded once, each token gets its span in the text,
and the spans are joined to the sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.storage import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SECTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())])
COUNTS = pa.struct([("n_tokens", pa.int64()), ("outside", pa.int64()), ("sections", pa.list_(SECTION))])
COUNTS_DDL = "n_tokens bigint, outside bigint, sections array<struct<start: bigint, end: bigint, n_tokens: bigint>>"


class SpanEncoder:
    """Encodes texts and tells where in the text each token begins."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]

    def starts(self, text: str) -> np.ndarray:
        """Byte at which each token starts."""
        lengths = self.lengths[self.encoding.encode_to_numpy(text, disallowed_special=())]
        return np.cumsum(lengths) - lengths


def section_counts(encoder: SpanEncoder, text: str | None, sections: list[tuple[int, int]] | None) -> dict:
    """Tokens of each section (character ranges, ends exclusive) or, without sections, of each line.

    A token belongs to the section that holds its first byte, also when it runs
    on into the next one. Tokens that start in no section are ``outside``; one
    that starts in several overlapping ones counts in each.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts = encoder.starts(text or "")
    characters = np.concatenate((np.flatnonzero(data & 0xC0 != 0x80), [len(data)]))
    if sections is None:
        breaks = np.searchsorted(characters, np.flatnonzero(data == 10)) + 1
        borders = np.unique(np.concatenate(([0], breaks, [len(characters) - 1])))
        ranges = np.stack((borders[:-1], borders[1:]), axis=1)
    else:
        ranges = np.array(sections, np.int64).reshape(-1, 2)
    first, end = characters[np.clip(ranges, 0, len(characters) - 1)].T
    counts = np.maximum(np.searchsorted(starts, end) - np.searchsorted(starts, first), 0)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, first[end > first], 1)
    np.add.at(change, end[end > first], -1)
    covered = np.cumsum(change)[starts] > 0
    return {
        "n_tokens": len(starts),
        "outside": int((~covered).sum()),
        "sections": [dict(zip(("start", "end", "n_tokens"), map(int, x))) for x in zip(*ranges.T, counts)],
    }


def token_counts(spark: SparkSession, text: Column, vocabulary: str, sections: Column | None = None) -> Column:
    """A struct column: ``n_tokens`` of the whole text, ``sections`` with their shares, ``outside``.

    ``vocabulary`` is the path of a rank file. ``sections`` is an array of
    structs of two character positions, start and end; without it, each line
    with its line break is a section. A NULL text has no tokens; NULL sections
    count as an empty array, and NULL bounds as 0.
    """
    ranks = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def by_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(ranks.value)
        for texts in batches:
            yield pa.array([section_counts(encoder, t.as_py(), None) for t in texts], COUNTS)

    def by_section(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(ranks.value)
        for texts, given in batches:
            rows = ((t.as_py(), [tuple(v or 0 for v in (s or {0: 0, 1: 0}).values()) for s in g.as_py() or []]) for t, g in zip(texts, given))
            yield pa.array([section_counts(encoder, *row) for row in rows], COUNTS)

    if sections is None:
        return F.arrow_udf(by_line, COUNTS_DDL).asNondeterministic()(text)
    return F.arrow_udf(by_section, COUNTS_DDL).asNondeterministic()(text, sections)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    counted = documents.select("doc_id", token_counts(spark, F.col("text"), vocabulary).alias("counted"))
    return counted.select("doc_id", "counted.n_tokens", "counted.sections")
