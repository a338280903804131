"""Finds passages of benchmark items in documents.

Every benchmark item is cut into windows of consecutive words. The documents
of each slice of a task are indexed with an FM-index over their words, all
windows are searched in it at once, and overlapping finds merge into removal
spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.fm_index import FMIndex
from tracelens.llm.storage import read_table
from tracelens.llm.words import ALPHANUMERIC, hashed_words, text_bytes, text_slices, word_spans

WINDOW_WORDS = 13
#: Characters of benchmark text searched in one pass, which bounds what is sent to the executors.
BLOCK_CHARS = 20_000_000
#: Share of a document's words from which it counts as contaminated: one in this many.
CONTAMINATED_ONE_IN = 20

SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))])
FOUND_DDL = (
    "n_words bigint, spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>,"
    " items array<string>"
)


class Phrases:
    """The distinct windows of a block of benchmark items, by length, with their items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes, offsets = hashed_words(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC)
        self.vocabulary = np.unique(hashes)
        symbols = np.searchsorted(self.vocabulary, hashes) + 2
        owners: dict[int, list] = {}
        for (item, _), start, end in zip(items, offsets, offsets[1:]):
            length = min(window, end - start)
            if length:
                windows = np.lib.stride_tricks.sliding_window_view(symbols[start:end], length)
                owners.setdefault(int(length), []).append((item, windows))
        #: For each length: the patterns, and the items of each pattern.
        self.patterns: list[tuple[np.ndarray, list[list[str]]]] = []
        for length, found in sorted(owners.items()):
            distinct, inverse = np.unique(np.concatenate([w for _, w in found]), axis=0, return_inverse=True)
            names: list[list[str]] = [[] for _ in distinct]
            for item, pattern in zip(np.repeat([i for i, _ in found], [len(w) for _, w in found]), inverse.ravel()):
                names[pattern].append(str(item))
            self.patterns.append((distinct, names))
        self.shortest = min(owners, default=0)

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text its word count, the merged spans of all finds, and the items found."""
        hashes, offsets = hashed_words(texts, ALPHANUMERIC)
        counts = np.diff(offsets)
        if self.shortest == 0 or not len(hashes):
            return _found(counts, {}, {})
        spot = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[spot] == hashes
        # Only runs of benchmark words as long as the shortest window can hold a find.
        text_of = np.repeat(np.arange(len(counts)), counts)
        run = np.cumsum(np.concatenate(([True], ~known[1:] | ~known[:-1] | (text_of[1:] != text_of[:-1])))) - 1
        kept = np.flatnonzero(known & (np.bincount(run)[run] >= self.shortest))
        if not len(kept):
            return _found(counts, {}, {})
        # A separator (symbol 1) after each run.
        gaps = np.cumsum(np.concatenate(([0], run[kept][1:] != run[kept][:-1])))
        sequence = np.ones(len(kept) + gaps[-1] + 1, np.int64)
        place = np.arange(len(kept)) + gaps
        sequence[place] = spot[kept] + 2
        word_at = np.zeros(len(sequence), np.int64)
        word_at[place] = kept
        index = FMIndex(sequence)
        change = np.zeros(len(hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for patterns, names in self.patterns:
            which, positions = index.locate(patterns)
            words = word_at[positions]
            np.add.at(change, words, 1)
            np.add.at(change, words + patterns.shape[1], -1)
            for text, pattern in np.unique(np.stack((text_of[words], which), axis=1), axis=0).tolist():
                items.setdefault(text, set()).update(names[pattern])
        hit = np.concatenate(([0], (np.cumsum(change)[:-1] > 0).astype(np.int8), [0]))
        border = np.zeros(len(hit), bool)
        border[offsets[:-1] + 1] = True
        starts = np.flatnonzero((hit == 1) & ((np.roll(hit, 1) == 0) | border)) - 1
        ends = np.flatnonzero((hit == 1) & ((np.roll(hit, -1) == 0) | np.roll(border, -1)))
        data, byte_offsets = text_bytes(texts)
        first, last = word_spans(data, byte_offsets, ALPHANUMERIC)
        characters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
        spans: dict[int, list] = {}
        for start, end in zip(starts.tolist(), ends.tolist()):
            text = int(text_of[start])
            base, origin = offsets[text], characters[byte_offsets[text]]
            spans.setdefault(text, []).append(
                (start - base, end - base, characters[first[start]] - origin, characters[last[end - 1]] - origin)
            )
        return _found(counts, spans, items)


def _found(counts: np.ndarray, spans: dict, items: dict) -> pa.Array:
    names = [f.name for f in SPAN]
    rows = [
        {
            "n_words": int(n),
            "spans": [dict(zip(names, map(int, s))) for s in spans.get(i, ())],
            "items": sorted(items.get(i, ())),
        }
        for i, n in enumerate(counts)
    ]
    return pa.array(rows, FOUND)


def _merged(a: list[dict], b: list[dict]) -> list[dict]:
    """Union of two lists of spans of one text."""
    out: list[dict] = []
    for span in sorted(a + b, key=lambda s: s["first_word"]):
        if out and span["first_word"] <= out[-1]["end_word"]:
            if span["end_word"] > out[-1]["end_word"]:
                out[-1] = out[-1] | {"end_word": span["end_word"], "end": span["end"]}
        else:
            out.append(span)
    return out


def _blocks(benchmark: DataFrame, item: str, text: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded text; the driver holds one at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for name, words in rows.toLocalIterator():
        if block and size + len(words) > block_chars:
            yield block
            block, size = [], 0
        block.append((name or "", words))
        size += len(words)
    yield block


def benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    output: str = "benchmark_passages",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` with a struct column of the benchmark passages in each text.

    The struct holds ``n_words``; ``spans``, the merged removal spans as word
    and character ranges, ends exclusive; and ``items``, the sorted ids of all
    items with at least one window in the text. Words are runs of ASCII letters,
    digits and non-ASCII characters, compared in lower case. An item shorter
    than ``window`` words is one window; items without words never match.
    A NULL or empty text has no words and no spans. Rows are kept as they are,
    repeated ones too; a column already named ``output`` is replaced.

    The benchmark is searched in blocks of at most ``block_chars`` characters
    (or one longer item), one pass over the documents for each.
    """
    for number, block in enumerate(_blocks(benchmark, item, item_text, block_chars)):
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases(block, window))
        found = _search(phrases, merge=number > 0)
        inputs: list[Column] = [F.col(f"`{text}`")] + ([F.col(f"`{output}`")] if number else [])
        documents = documents.withColumn(output, found(*inputs))
    return documents


def _search(phrases, merge: bool):
    def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _all(phrases.value, texts)

    def further(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows = [
                new | {"spans": _merged(old["spans"], new["spans"]), "items": sorted({*old["items"], *new["items"]})}
                for old, new in zip(earlier.to_pylist(), _all(phrases.value, texts).to_pylist())
            ]
            yield pa.array(rows, FOUND)

    return F.arrow_udf(further if merge else first, FOUND_DDL).asNondeterministic()


def _all(phrases: Phrases, texts: pa.Array) -> pa.Array:
    parts = [phrases.search(part) for part in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], FOUND)


def hit_words(found: Column) -> Column:
    """Number of words inside the spans of a ``benchmark_passages`` column."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty, and at least one, lies in a benchmark passage."""
    hits = hit_words(found)
    return (hits > 0) & (hits * CONTAMINATED_ONE_IN >= found["n_words"])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words in benchmark passages, the items found and the verdict."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = F.col("found")
    return benchmark_passages(documents, read_table(spark, root, "benchmark"), output="found").select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
