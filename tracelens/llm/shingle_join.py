"""Links documents whose sets of word shingles are nearly equal, without listing all pairs.

All shingles have one global order, common ones last. Two sets as similar as
asked must share a shingle among the first few of each, which finds all
candidates. Small sketches of both sets rule out most pairs that differ too
much. The overlap of the others is counted by vertical partitions: the order is
cut into fragments, each fragment counts its own part, and the parts of a pair
are summed.

Large groups of near copies are linked in two steps. First each document is
compared only with the most central one that shares an early shingle. What this
joins into one component needs no more comparison; the second step compares
every remaining pair of candidates from different components, so that no link
between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.storage import read_table, stored
from tracelens.llm.words import NOT_SPACE, hashed_words, mixed, text_slices
from tracelens.operators.components import connected_components

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths of the union.
SIMILAR = 80
#: Parts of the global shingle order that are counted separately.
FRAGMENTS = 8
#: Common shingles put last in the order. The number changes only how much is compared, never the result.
COMMON_SHINGLES = 200_000

#: Most bits of a map that marks documents or shingles (32 MB), and bits for each of them below that.
#: A smaller map lets more rows through that are not marked, which costs work but changes no result.
MARKS, MARKS_EACH = 1 << 28, 32
#: Bytes of text handled at once; the arrays made from it are some twenty times as large.
SLICE = 250_000

_SEEDS = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)

SET = pa.struct(
    [("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("first", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))]
)
SET_DDL = "n bigint, low bigint, high bigint, first array<bigint>, sketch array<bigint>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in that order.

    A text of fewer words than a shingle has its whole sequence as one; a text
    without words has none.
    """
    words, offsets = hashed_words(texts, NOT_SPACE)
    counts = np.diff(offsets)
    text_of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - offsets[:-1][text_of]
    sums = np.zeros(len(words), np.uint64)
    for step, seed in enumerate(_SEEDS):
        reach = place + step < counts[text_of]
        sums[reach] += words[np.flatnonzero(reach) + step] * seed
    starts = (place + SHINGLE_WORDS <= counts[text_of]) | (place == 0)
    text_of, hashes = text_of[starts], mixed(sums[starts])
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return text_of[new], hashes[new].view(np.int64)


def sketches(text_of: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A row of bits for each set, about as many as it has shingles, in 64-bit words.

    Each shingle flips one bit. Two sets differ in at least as many shingles as
    their sketches do in bits. The number of words is a power of two, so that a
    longer sketch can be folded to the length of a shorter one.
    """
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(words)))
    slots = hashes & (64 * words[text_of] - 1)
    bits = np.zeros(starts[-1], np.int64)
    np.bitwise_xor.at(bits, starts[text_of] + (slots >> 6), np.int64(1) << (slots & 63))
    return pa.ListArray.from_arrays(starts.astype(np.int32), bits)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    # The worker may still hold free memory from tasks of other operators.
    pa.default_memory_pool().release_unused()
    return text_slices(texts, SLICE)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a slice share. One that is common overall is common in some slice."""
    for batch in batches:
        for texts in _slices(batch.column(0)):
            hashes, counts = np.unique(shingle_sets(texts)[1], return_counts=True)
            yield pa.record_batch({"shingle": hashes[counts > 1], "n": counts[counts > 1]})


def _set_column(spark: SparkSession, common: np.ndarray, text: Column) -> Column:
    """Size, digest and first shingles of each text's set; ``common`` holds shingles from rare to frequent."""
    by_value = np.argsort(common)
    shared = spark.sparkContext.broadcast((common[by_value], by_value + 1))

    def describe(texts: pa.Array) -> pa.Array:
        values, ranks = shared.value
        text_of, hashes = shingle_sets(texts)
        late = np.zeros(len(hashes), np.int64)
        if len(values):
            spot = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
            late = np.where(values[spot] == hashes, ranks[spot], 0)
        order = np.lexsort((late, text_of))
        sizes = np.bincount(text_of, minlength=len(texts))
        starts = np.concatenate(([0], np.cumsum(sizes)))
        sums = [
            np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes.view(np.uint64) ^ np.uint64(s)))))[starts])
            for s in (1, 2)
        ]
        reach = np.where(sizes > 0, sizes + (-SIMILAR * sizes) // 100 + 1, 0)
        place = np.arange(len(hashes)) - starts[:-1][text_of]
        first = pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(reach))).astype(np.int32), hashes[order][place < reach[text_of]]
        )
        columns = [pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), first]
        columns.append(sketches(text_of, hashes, sizes))
        return pa.StructArray.from_arrays(columns, fields=list(SET))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([describe(part) for part in _slices(texts)] or [pa.array([], SET)])

    return F.arrow_udf(run, SET_DDL).asNondeterministic()(text)


def _bitmap(some: DataFrame, n: int) -> tuple[Column, Broadcast]:
    """A bitmap of bounded size for the one column of ``some``, with about ``n`` values, and the place of a row's value in it."""
    marks = min(MARKS, 64 << (n * MARKS_EACH // 64).bit_length())
    slot = F.pmod(F.xxhash64(some.columns[0]), F.lit(marks))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("slot", F.lit(64)).cast("int"))
    words = some.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    bitmap = np.zeros(marks // 64, np.int64)
    # Arrow batches hold the words as plain numbers; as row objects they would take some thirty times the memory.
    for batch in words.select(F.col("word").cast("int"), "bits").toArrow().to_batches():
        bitmap[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return slot, some.sparkSession.sparkContext.broadcast(bitmap)


def _at(bitmap: np.ndarray, slots: pa.Array) -> pa.Array:
    slots = slots.to_numpy(zero_copy_only=False)
    return pa.array((bitmap[slots // 64] >> (slots % 64)) & 1 == 1)


def _marked(some: DataFrame, n: int) -> Column:
    """Whether a row's value is in ``some``; a few other values pass too. Large rows need not move for it."""
    slot, shared = _bitmap(some, n)

    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slots in batches:
            yield _at(shared.value, slots)

    return F.arrow_udf(look, "boolean").asNondeterministic()(slot)


def _fragments(batches: Iterator[pa.RecordBatch], marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """The shingles of each marked document by fragment of the hash range."""
    for batch in batches:
        batch = batch.filter(_at(marks.value, batch.column(2)))
        start = 0
        for texts in _slices(batch.column(1)):
            text_of, hashes = shingle_sets(texts)
            fragment = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.int64) * FRAGMENTS >> 32
            group = text_of * FRAGMENTS + fragment
            borders = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))[: len(group)]
            yield pa.record_batch(
                {
                    "doc": batch.column(0).take(pa.array(start + text_of[borders])),
                    "fragment": fragment[borders].astype(np.int32),
                    "shingles": pa.ListArray.from_arrays(np.append(borders, len(group)).astype(np.int32), hashes),
                }
            )
            start += len(texts)


def _could_link(a: str, b: str) -> Column:
    """Whether two sets can be similar if a shingle at these places is the first that they share."""
    rest = F.least(F.expr(f"{a}.n - {a}.place"), F.expr(f"{b}.n - {b}.place"))
    return rest * (100 + SIMILAR) >= F.expr(f"{a}.n + {b}.n") * SIMILAR


def _differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    size = F.least(F.size(a), F.size(b))

    def differing(i: Column) -> Column:
        folded = [F.coalesce(F.get(s, i + size), F.lit(0).cast("bigint")) for s in (a, b)]
        return F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i)).bitwiseXOR(folded[0]).bitwiseXOR(folded[1]))

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + differing(i))


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sketches do not rule out that they are similar."""
    u, v = (sets.select(F.col("doc").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "uv")
    both = pairs.join(u, ["u", "nu"]).join(v, ["v", "nv"])
    differing = _differing_bits(F.col("sketch_u"), F.col("sketch_v"))
    return both.where(differing * (100 + SIMILAR) <= (F.col("nu") + F.col("nv")) * (100 - SIMILAR)).select(*pairs.columns).distinct()


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v with their sizes) that are similar, from overlaps counted by fragment."""
    pairs = stored(_near(pairs, sets), "near-pairs")
    # Marked rows are picked by the worker that cuts them, since a second one beside it takes memory.
    slot, marks = _bitmap(pairs.select(F.explode(F.array("u", "v")).alias("doc")), 2 * pairs.count())
    involved = texts.where("doc IS NOT NULL").select("doc", "text", slot.alias("slot"))
    parts = involved.mapInArrow(partial(_fragments, marks=marks), "doc bigint, fragment int, shingles array<bigint>")
    parts = stored(parts, "shingle-fragments")
    left = parts.select(F.col("doc").alias("u"), "fragment", F.col("shingles").alias("a"))
    right = parts.select(F.col("doc").alias("v"), "fragment", F.col("shingles").alias("b"))
    # A repeated row brings its fragments again; each counts once.
    shared = [F.coalesce(F.max(F.when(F.col("fragment") == k, F.col("size"))), F.lit(0)) for k in range(FRAGMENTS)]
    overlaps = (
        pairs.join(left, "u")
        .join(right, ["v", "fragment"])
        .select("u", "v", "nu", "nv", "fragment", F.size(F.array_intersect("a", "b")).alias("size"))
        .groupBy("u", "v", "nu", "nv")
        .agg(sum(shared[1:], shared[0]).alias("shared"))
    )
    return overlaps.where(F.col("shared") * (100 + SIMILAR) >= (F.col("nu") + F.col("nv")) * SIMILAR).select("u", "v")


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs of the structs ``a`` and ``b``, smaller id first."""
    a_first = F.col("a.doc") < F.col("b.doc")
    ordered = [F.when(a_first, F.col(f"{x}.{f}")).otherwise(F.col(f"{y}.{f}")) for f in ("doc", "n") for x, y in ("ab", "ba")]
    return rows.select(*[c.alias(name) for c, name in zip(ordered, ("u", "v", "nu", "nv"))]).distinct()


def shingle_components(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``documents``: its key, set size, class of equal sets and component.

    Columns are ``key``, ``n_shingles``, ``class_id`` (smallest key with the same
    set) and ``component_id`` (smallest key reachable through links). Keys are
    integers. Rows with the same key share their links; a row without a key, or
    without words, is linked with nothing and stands for itself. The search runs
    when this function is called; intermediate tables go to the shared folder.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{key}`").cast("bigint").alias("doc"), F.col(f"`{text}`").alias("text"))
    counts = rows.select("text").mapInArrow(_common, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()["shingle"].to_numpy()[::-1]
    sets = stored(rows.select("doc", _set_column(spark, common, F.col("text")).alias("set")).select("doc", "set.*"), "shingle-sets")

    filled = sets.where("n > 0 AND doc IS NOT NULL")
    classes = filled.groupBy("low", "high", "n").agg(F.min("doc").alias("class_id"))
    # Stored, so that no later stage runs this Python filter and another one at once.
    heads = filled.select("doc", "n", "first").where(_marked(classes.select(F.col("class_id").alias("doc")), sets.count()))
    heads = stored(heads, "class-heads")
    places = heads.select("doc", "n", F.posexplode("first").alias("place", "shingle"))
    repeated = stored(places.groupBy("shingle").count().where("count > 1").select("shingle"), "repeated-shingles")
    places = stored(places.where(_marked(repeated, repeated.count())), "shared-shingles")

    member = F.struct("doc", "n", "place")
    central = places.groupBy("shingle").agg(F.min_by(member, F.struct(F.col("place") / F.col("n"), "doc")).alias("b"))
    stars = places.select("shingle", member.alias("a")).join(central, "shingle").where("a.doc != b.doc").where(_could_link("a", "b"))
    tried = stored(_pairs(stars), "central-pairs")
    links = stored(_links(tried, filled, rows), "central-links")
    component = _components(links)

    labelled = places.join(component, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    labelled = stored(labelled, "labelled-shingles")
    sizes = labelled.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n_components"))
    main = main.where("n_components > 1").select("shingle", "main")
    member = F.struct("doc", "n", "place", "component")
    mixed_ = labelled.join(main, "shingle").select("shingle", "main", member.alias("a"))
    # Of two documents in different components, at least one is outside the shingle's main component.
    across = (
        mixed_.where("a.component != main")
        .select("shingle", "a")
        .join(mixed_.select("shingle", F.col("a").alias("b"), "main"), "shingle")
        .where("a.component != b.component AND (b.component = main OR a.doc < b.doc)")
        .where(_could_link("a", "b"))
    )
    missing = stored(_pairs(across).join(tried, ["u", "v"], "left_anti"), "remaining-pairs")
    component = _components(links.unionByName(stored(_links(missing, filled, rows), "remaining-links")))

    found = (
        sets.drop("first", "sketch")
        .join(classes, ["low", "high", "n"], "left")
        .withColumn("class_id", F.when(F.col("n") > 0, F.when(F.col("doc").isNotNull(), F.col("class_id"))))
        .join(component.withColumnRenamed("doc", "class_id"), "class_id", "left")
    )
    class_id = F.coalesce("class_id", "doc")
    return found.select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), class_id.alias("class_id"), F.coalesce("component", class_id).alias("component_id")
    )


def _components(links: DataFrame) -> DataFrame:
    """Smallest linked document for each document with a link."""
    nodes = links.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return connected_components(nodes, links).select(F.col("id").alias("doc"), "component")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-copy component of every document."""
    return shingle_components(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id", "class_id")
