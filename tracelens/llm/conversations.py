"""Finds faults in the structure of conversations and repairs them at the least cost.

Turns are first reduced to one letter each, from which each conversation's edits
follow (``turn_edits``). The edits then meet the texts again, which stream past
in order, so that no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.storage import stored
from tracelens.llm.turn_edits import cheapest_edits, edited, edits_cost

SPACES = r"\x20\x09-\x0D"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
LEGAL_PAIRS = frozenset(["su", "ua", "au"])
#: Place of a turn in its conversation. Turns with the same number have a fixed order.
ORDER = ["turn", "role", "digest"]


def _turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every different turn once, with its copies counted; NULL roles and texts are one space."""
    filled = [F.coalesce(F.col(f"`{c}`"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    rows = conversations.select(F.col(f"`{key}`").cast("string").alias("conv"), F.col(f"`{turn}`").cast("bigint").alias("turn"), *filled)
    counted = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("n"))
    return counted.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns without their texts, but with the role's initial and the first fault of their first copy."""
    firsts = turns.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    # Joined by the turn as well, so that a text repeated all over a conversation is no large group.
    firsts = firsts.select(F.col("conv").alias("c"), F.col("first.turn").alias("t"), F.col("role").alias("r"), F.col("digest").alias("d"))
    is_first = F.col("conv").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK)
        .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), TRUNCATED)
        .otherwise(0)
    )
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o")
    found = turns.select("conv", *ORDER, "n", initial.alias("initial"), fault.alias("fault")).join(firsts, is_first, "left")
    repeated = F.when(F.col("d").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    return found.select("conv", *ORDER, "n", "initial", repeated.alias("fault"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _report(turns: Iterator[tuple]) -> tuple:
    """Counts of faults, and the edits, of one conversation's turns in order."""
    letters, counts = [], [0] * 4
    numbers = illegal = 0
    first = last = before = None
    for _, number, _, _, copies, initial, fault in turns:
        if number is not None and number != last:
            first, last, numbers = number if first is None else first, number, numbers + 1
        faults = [fault] + [fault if fault == BLANK else DUPLICATE] * (copies - 1)
        for fault in faults:
            counts[fault] += 1
            illegal += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
            letters.append("x" if fault in (BLANK, DUPLICATE) else initial.upper() if fault == TRUNCATED else initial)
    letters = "".join(letters)
    audit = cheapest_edits(letters)
    return last - first + 1 - numbers if numbers else 0, *counts[1:], illegal, edits_cost(letters, audit), audit


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 10_000, most_chars: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size."""
    waiting, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        chars += len(row[-1])
        if len(waiting) == most_rows or chars > most_chars:
            yield batch()
            waiting, chars = [], 0
    if waiting:
        yield batch()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv", pa.string()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
    yield from _batches(((conv, *_report(turns)) for conv, turns in groupby(_rows(batches), itemgetter(0))), schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[tuple[str, str]]]]:
    """Each conversation with its turns after the edits, which come first among its rows."""
    for conv, rows in groupby(_rows(batches), itemgetter(0)):
        audit = next(rows)[1]
        yield conv, edited(audit, ((role, text) for _, _, role, text, n in rows for _ in range(n)))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv, turns in _edited(batches):
            digest, between = hashlib.sha256(), ""
            for role, text in turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv, digest.hexdigest()

    yield from _batches(rows(), pa.schema([("conv", pa.string()), ("repaired_sha256", pa.string())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv", pa.string()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    yield from _batches(((conv, i, *turn) for conv, turns in _edited(batches) for i, turn in enumerate(turns)), schema)


class RepairedConversations:
    """Conversations from a table with a row for each turn, repaired at the least cost.

    A turn is blank (nothing but white space), a duplicate (of an earlier turn's
    role and text) or truncated (its text ends without ``.``, ``!`` or ``?``); its
    first fault counts. Blank and duplicate turns go; truncated ones go or stay at
    a cost. Turns follow each other by number, those without one first. NULL
    roles and texts are one space, rows without a key are one conversation, and
    repeated rows are duplicates. Other columns are ignored. Keys are integers or
    strings.

    One task reads a conversation's turns one after the other, as its digest
    demands, but holds only a letter for each.
    """

    def __init__(self, conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.key, self.kind = key, conversations.schema[key].dataType
        self.turns = stored(_turns(conversations, key, turn, role, text), "turns")
        letters = _in_order(_with_faults(self.turns).select("conv", *ORDER, "n", "initial", "fault"), "conv", *ORDER)
        kinds = ", ".join(f"{c} bigint" for c in COUNTS)
        self.found = stored(letters.mapInArrow(_reports, f"conv string, {kinds}, audit string"), "conversation-edits")

    def _with_edits(self) -> DataFrame:
        """The turns of each conversation in order, after a row with its edits."""
        edits = self.found.select("conv", "audit")
        rows = self.turns.withColumn("is_turn", F.lit(True)).unionByName(edits.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
        return _in_order(rows, "conv", "is_turn", *ORDER).select("conv", "audit", "role", "text", "n")

    def _named(self, frame: DataFrame) -> DataFrame:
        return frame.select(F.col("conv").cast(self.kind).alias(self.key), *[c for c in frame.columns if c != "conv"])

    def reports(self) -> DataFrame:
        """Per conversation: missing turn numbers (``gaps``), faults, turns out of order (``illegal``), edits, and a digest of the result."""
        hashes = self._with_edits().mapInArrow(_hashes, "conv string, repaired_sha256 string")
        hashes = hashes.withColumnRenamed("conv", "c")
        return self._named(self.found.join(hashes, F.col("conv").eqNullSafe(F.col("c"))).drop("c"))

    def turns_after(self) -> DataFrame:
        """The repaired conversations: key, ``place`` from 0, ``role`` and ``text``."""
        return self._named(self._with_edits().mapInArrow(_repaired, "conv string, place bigint, role string, text string"))


def _in_order(rows: DataFrame, key: str, *order: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key, *order)
