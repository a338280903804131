"""Aligns the tokens of two tokenizers in every document and finds the usual partner of each.

Where a token of each tokenizer ends at the same byte, the two are linked. How
often an id pair is linked in the whole corpus is counted outside memory:

1. Documents are encoded in slices. A slice's links, sorted by pair with the
   second tokenizer's ids leading, are cut by radix of that id into compressed
   runs, which go to the shared folder.
2. Per radix, a heap merges bounded groups of runs into counts of each pair, and
   the groups' counts are summed.
3. The counts of a radix stream back over its runs, and each slice sums what its
   documents gained.

A pair that makes up a large share of all links is spread over all groups.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracelens.llm.storage import read_table, stored
from tracelens.llm.token_counts import SPLIT_PATTERN
from tracelens.llm.words import text_slices

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text, and documents, whose links share a run, and bytes that are encoded at once.
RUN_BYTES, RUN_DOCUMENTS, ENCODED_BYTES = 4_000_000, 20_000, 500_000
#: Parts into which ids are dealt, and most slices whose runs one task merges.
RADIX, MERGED = 32, 256
#: A pair is one number: the second tokenizer's id times this, plus the first's.
PAIR = 1 << 32


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        characters = byte_characters()
        ranks = {bytes(characters[c] for c in t): i for t, i in model["vocab"].items() if all(c in characters for c in t)}
        # Special tokens are no product of merges; their strings in texts are plain text.
        merged = set(merged)
        ranks = {t: i for t, i in ranks.items() if len(t) == 1 or i in merged}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelled[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) for t in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.spelled = [self._spelled(i) for i in range(self.processor.get_piece_size())]

    def _spelled(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        if self.processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.processor.is_control(i) or self.processor.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.processor.encode(texts, num_threads=1)]


class Aligner:
    def __init__(self, vocabulary: bytes, model: bytes):
        self.sides = ByteTokenizer(vocabulary), PieceTokenizer(model)
        self.lengths = [np.array(list(map(len, side.spelled))) for side in self.sides]
        # Each id as text, followed by what stands after it: another of its group, or the group's end.
        self.names = [f"{i}{after}" for side, end in zip(self.sides, "|;") for i in range(len(side.spelled)) for after in ("," + end)]
        self.first_name = [0, 2 * len(self.lengths[0])]

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers; none where either does not spell a space and the text."""
        none = np.zeros(0, np.int64)
        filled = [t or "" for t in texts]
        for text, *ids in zip(filled, *[side.encode(filled) for side in self.sides]):
            whole = b" " + text.encode()
            same = text and all(b"".join(map(side.spelled.__getitem__, i.tolist())) == whole for side, i in zip(self.sides, ids))
            yield tuple(ids) if same else (none, none)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, str]:
        """The linked pairs in order, and ``a1,a2|b1;a3|b2,b3``: the ids between common ends."""
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b))]
        marked = np.zeros(ends[0][-1] + 1 if len(a) else 1, np.int8)
        for side in ends:
            marked[side] += 1
        last = [marked[side] == 2 for side in ends]
        group = [np.cumsum(x) - x for x in last]
        # Before a token stand all of its own side, and the other side's of earlier groups (for b also of its own).
        before_a = np.searchsorted(group[1], group[0], side="left")
        before_b = np.searchsorted(group[0], group[1], side="right")
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before_a] = 2 * a + last[0]
        names[np.arange(len(b)) + before_b] = 2 * b + last[1] + self.first_name[1]
        return b[last[1]] * PAIR + a[last[0]], "".join(map(self.names.__getitem__, names.tolist()))[:-1]


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, each as steps from one to the next, compressed together."""
    sizes = np.array([len(x) for x in arrays], np.int64)
    return zstandard.compress(b"".join(x.astype(np.int64).tobytes() for x in (sizes, *[np.diff(x, prepend=0) for x in arrays])), 1)


def _unpacked(data: bytes, n: int) -> list[np.ndarray]:
    numbers = np.frombuffer(zstandard.decompress(data), np.int64)
    return [np.cumsum(part) for part in np.split(numbers[n:], np.cumsum(numbers[: n - 1]))]


def _runs(pairs: np.ndarray, documents: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Per radix: the slice's pairs with their counts, and the documents of each pair with theirs."""
    radix = pairs // PAIR % RADIX
    order = np.lexsort((documents, pairs, radix))
    pairs, documents, radix = pairs[order], documents[order], radix[order]
    new_pair = np.diff(pairs, prepend=-1) != 0
    starts = np.flatnonzero(new_pair | (np.diff(documents, prepend=-1) != 0))
    counts = np.diff(np.append(starts, len(pairs)))
    pairs, documents, radix = pairs[starts], documents[starts], radix[starts]
    borders = np.searchsorted(radix, np.arange(RADIX + 1))
    for r, (start, end) in enumerate(zip(borders, borders[1:])):
        if start < end:
            first = np.flatnonzero(np.diff(pairs[start:end], prepend=-1))
            totals = np.add.reduceat(counts[start:end], first)
            yield r, _packed(pairs[start:end][first], totals), _packed(np.diff(np.append(first, end - start)), documents[start:end], counts[start:end])


def _encoded(shared, keep_groups: bool, kind: pa.DataType):
    """Writes a row for each document and, after those of a slice, a row for each of its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        slice_id = TaskContext.get().partitionId() << 32
        pairs: list[np.ndarray] = []
        documents = size = 0

        def runs() -> pa.RecordBatch:
            lengths = [len(p) for p in pairs]
            rows = list(_runs(np.concatenate(pairs), np.repeat(np.arange(len(pairs)), lengths)))
            found = {"slice": [slice_id] * len(rows), "radix": [r[0] for r in rows], "pairs": [r[1] for r in rows], "records": [r[2] for r in rows]}
            return _with_all(found, len(rows))

        def _with_all(found: dict, n: int) -> pa.RecordBatch:
            return pa.record_batch([pa.array(found[f.name], f.type) if f.name in found else pa.nulls(n, f.type) for f in schema], schema=schema)

        integers = [("slice", pa.int64()), ("radix", pa.int32()), ("place", pa.int32())]
        counts = [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups")]
        schema = pa.schema([*integers, ("pairs", pa.binary()), ("records", pa.binary()), ("key", kind), *counts, ("groups_sha256", pa.string()), ("groups", pa.string())])
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(1), ENCODED_BYTES):
                rows = []
                for a, b in aligner.tokens(texts.to_pylist()):
                    links, groups = aligner.groups(a, b)
                    rows.append((len(pairs), len(a), len(b), len(links), hashlib.sha256(groups.encode()).hexdigest() if len(a) else "", groups if keep_groups else None))
                    pairs.append(links)
                names = ["place", "n_a", "n_b", "n_groups", "groups_sha256", "groups"]
                found = dict(zip(names, zip(*rows))) | {"slice": [slice_id] * len(rows), "key": batch.column(0).slice(start, len(rows))}
                yield _with_all(found, len(rows))
                start += len(rows)
                size += texts.nbytes
                if size > RUN_BYTES or len(pairs) > RUN_DOCUMENTS:
                    yield runs()
                    slice_id, size = slice_id + 1, 0
                    pairs.clear()
        if pairs:
            yield runs()

    return run


def _pair_counts(runs: pd.DataFrame) -> pd.DataFrame:
    """The counts of each pair over some runs of one radix, merged by a heap."""
    sorted_runs = [zip(*(x.tolist() for x in _unpacked(data, 2))) for data in runs["pairs"]]
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*sorted_runs), itemgetter(0))]
    return pd.DataFrame(merged, columns=["pair", "n"])


def _packed_counts(counts: pd.DataFrame) -> pd.DataFrame:
    """All pairs of one radix with their counts and whether each is the highest of its second id."""
    counts = counts.sort_values("pair")
    packed = _packed(*[counts[c].to_numpy(np.int64) for c in ("pair", "n", "best")])
    return pd.DataFrame({"radix": [counts["radix"].iloc[0]], "counts": [packed]})


def _gains(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the documents of each slice gain from the pairs of one radix."""
    pairs, total, best = _unpacked(counts["counts"][0].as_py(), 3)
    found: dict[str, list] = {"slice": [], "best": [], "total": []}
    for slice_id, own, records in zip(*[runs[c].to_pylist() for c in ("slice", "pairs", "records")]):
        here = np.searchsorted(pairs, _unpacked(own, 2)[0])
        sizes, documents, counted = _unpacked(records, 3)
        here = np.repeat(here, sizes)
        sums = np.zeros((2, documents.max() + 1), np.int64)
        np.add.at(sums[0], documents, counted * best[here])
        np.add.at(sums[1], documents, counted * total[here])
        for values, value in zip(found.values(), (slice_id, *sums)):
            values.append(value)
    kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())
    return pa.table([pa.array(values, kind) for values, kind in zip(found.values(), kinds)], list(found))


def _with_gains(documents: pa.Table, gains: pa.Table) -> pa.Table:
    sums = np.zeros((2, len(documents)), np.int64)
    for row, name in zip(sums, ("best", "total")):
        for values in gains[name]:
            row[: len(values)] += values.values.to_numpy()
    places = documents["place"].to_numpy()
    documents = documents.drop_columns(["slice", "place"])
    return documents.append_column("n_best", pa.array(sums[0][places])).append_column("count_sum", pa.array(sums[1][places]))


class TokenAlignment:
    """Links between the tokens of a byte-level vocabulary and of a SentencePiece model.

    ``vocabulary`` and ``model`` are paths. Both encode a space and the whole
    text, without special tokens. A text that is NULL or empty, or that a
    tokenizer changes, has no tokens. Repeated rows count like any others; other
    columns are ignored. The corpus is encoded when the object is made.
    """

    def __init__(self, documents: DataFrame, vocabulary: str, model: str, key: str = "doc_id", text: str = "text", keep_groups: bool = False):
        spark, self.key = documents.sparkSession, key
        shared = spark.sparkContext.broadcast((Path(vocabulary).read_bytes(), Path(model).read_bytes()))
        rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
        kind = rows.schema["key"].dataType
        schema = (
            f"slice bigint, radix int, place int, pairs binary, records binary, key {kind.simpleString()}, "
            "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, groups string"
        )
        arrow_kind = pa.string() if kind.simpleString() == "string" else pa.from_numpy_dtype({"int": "int32", "bigint": "int64"}[kind.simpleString()])
        encoded = stored(rows.mapInArrow(_encoded(shared, keep_groups, arrow_kind), schema), "token-runs")
        self.encoded = encoded.where("radix IS NULL").drop("radix", "pairs", "records")
        if not keep_groups:
            self.encoded = self.encoded.drop("groups")
        runs = encoded.where("radix IS NOT NULL")
        n_slices = runs.agg(F.count_distinct("slice")).first()[0]
        self.n_parts = max(1, math.ceil(n_slices / MERGED))
        self.runs = runs.select("slice", "radix", F.pmod(F.xxhash64("slice"), F.lit(self.n_parts)).cast("int").alias("part"), "pairs", "records")
        merged = self.runs.select("radix", "part", "pairs").groupBy("radix", "part").applyInPandas(_pair_counts, "pair bigint, n bigint")
        counts = merged.groupBy("pair").agg(F.sum("n").alias("n"))
        best = F.max("n").over(Window.partitionBy("b"))
        self.counts = stored(counts.withColumn("b", F.expr(f"pair div {PAIR}")).withColumn("best", (F.col("n") == best).cast("bigint")), "pair-counts")

    def pairs(self) -> DataFrame:
        """How often each id pair is linked: ``a_id``, ``b_id``, ``n``, and whether no other ``a_id`` is linked to ``b_id`` more often."""
        return self.counts.select((F.col("pair") % PAIR).alias("a_id"), F.col("b").alias("b_id"), "n", (F.col("best") == 1).alias("is_best"))

    def documents(self) -> DataFrame:
        """Per row: its tokens, groups and links, and what its links count in the corpus."""
        packed = self.counts.withColumn("radix", (F.col("b") % RADIX).cast("int")).groupBy("radix").applyInPandas(_packed_counts, "radix int, counts binary")
        packed = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(self.n_parts - 1))))
        gains = self.runs.groupBy("radix", "part").cogroup(packed.groupBy("radix", "part")).applyInArrow(_gains, "slice bigint, best array<bigint>, total array<bigint>")
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in self.encoded.schema if f.name not in ("slice", "place")]
        found = self.encoded.groupBy("slice").cogroup(gains.groupBy("slice")).applyInArrow(_with_gains, ", ".join([*columns, "n_best bigint", "count_sum bigint"]))
        return found.withColumn("n_links", F.col("n_groups")).withColumnRenamed("key", self.key)


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups of every document under two public vocabularies, with how usual their pairs are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = TokenAlignment(read_table(spark, root, "documents"), *[os.path.join(folder, f) for f in (BYTE_VOCABULARY, PIECE_MODEL)])
    return found.documents().select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
