"""Removes passages that repeat, within and across documents, wherever in a line they start or end.

1. Texts are cut by content: a boundary is where a word's hash is the least in some
   stretch of words that rolls over the text. Equal passages therefore have equal
   boundaries, however the text before them shifts. Any two equal passages of
   ``PASSAGE_WORDS`` words share one, with ``BOUNDARY_WORDS`` words after it.
2. Around boundaries that occur more than once, chunks a little shorter than a
   passage are hashed. Each repeated chunk leads to its first occurrence.
3. There the words themselves are compared, as far as both texts agree. Only runs
   of ``PASSAGE_WORDS`` equal words or more are removed.

Texts without repeated boundaries are read once and stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.storage import read_table, stored

#: Fewest words of a passage that is removed.
PASSAGE_WORDS = 50
#: Words that the hash at a boundary covers.
BOUNDARY_WORDS = 25
#: Chunks around a boundary start at every so many words.
STEP = 10
#: Words of a chunk; any passage around a boundary holds one.
CHUNK_WORDS = PASSAGE_WORDS - STEP + 1
#: A boundary is its hash's upper bits and its place, for texts of up to so many words.
PLACES = 1 << 28
#: Stands for removed words until emptied lines are gone.
GONE = "\uffff"


def line_chunks(text: Column) -> Column:
    """The lines of a text in order; joined by line breaks they give the text again."""
    return F.split(text, "\n", -1)


def words(text: Column) -> Column:
    """What stands between white space, so that line breaks and indents may differ."""
    return F.split(text, r"\s+", -1)


def hashed(*values: Column) -> Column:
    return F.xxhash64(*values)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, as the element of an array of one."""
    return F.transform(F.array(value), use)[0]


def _least_of_next(numbers: Column, length: int) -> Column:
    """For each number, the least of it and its successors, ``length`` in all; fewer at the end."""

    def least(steps: set[int]) -> Callable[[Column], Column]:
        return lambda a: F.transform(a, lambda x, i: F.least(x, *[F.get(a, i + s) for s in steps]))

    reach = 1
    while reach < length:
        steps = {min(reach, length - reach), min(2 * reach, length - reach)}
        numbers, reach = _bound(numbers, least(steps)), reach + max(steps)
    return numbers


def boundaries(text: Column) -> Column:
    """Place and hash of each boundary of a text; shorter texts than a passage have none."""
    stretch = PASSAGE_WORDS - BOUNDARY_WORDS + 1

    def choose(words: Column) -> Column:
        keys = F.transform(words, lambda w, i: hashed(w).bitwiseAND(-PLACES) + i)
        # Only whole stretches whose last place has all words of its hash.
        least = F.slice(_least_of_next(keys, stretch), 1, F.greatest(F.size(words) - PASSAGE_WORDS + 1, F.lit(0)))
        places = F.transform(F.array_distinct(least), lambda k: k.bitwiseAND(PLACES - 1).cast("int"))
        found = F.transform(places, lambda i: F.struct(i.alias("at"), hashed(F.slice(words, i + 1, BOUNDARY_WORDS)).alias("hash")))
        # Where the same words go on and on, every place is chosen; a few are enough.
        return _bound(found, lambda f: F.filter(f, lambda b, i: (i == 0) | (b["hash"] != F.get(f, i - 1)["hash"]) | (b["at"] % BOUNDARY_WORDS == 0)))

    return _bound(words(text), choose)


def chunks(text: Column, places: Column) -> Column:
    """Start and hash of the chunks around each boundary."""
    before = CHUNK_WORDS - BOUNDARY_WORDS
    steps = F.array(*[F.lit(s) for s in (*range(0, before, STEP), before)])

    def around(hashes: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.transform(steps, lambda s: p - s))))
        inside = F.filter(starts, lambda s: (s >= 0) & (s + CHUNK_WORDS <= F.size(hashes)))
        return F.transform(inside, lambda s: F.struct(s.alias("start"), hashed(F.slice(hashes, s + 1, CHUNK_WORDS)).alias("hash")))

    return _bound(F.transform(words(text), lambda w: hashed(w)), around)


def equal_runs(own: Column, start: Column, other: Column) -> Column:
    """Runs of ``PASSAGE_WORDS`` or more words that are the same in ``other`` and, from ``start``, in ``own``."""
    same = F.zip_with(F.slice(own, start + 1, F.size(other)), other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    breaks = F.filter(F.transform(same, lambda s, i: F.when(~s, i)), lambda i: i.isNotNull())

    def between(b: Column) -> Column:
        runs = F.transform(b, lambda x, i: F.struct((start + x + 1).alias("start"), (start + F.get(b, i + 1) - 1).alias("end")))
        return F.filter(runs, lambda r: r["end"] - r["start"] + 1 >= PASSAGE_WORDS)

    return _bound(F.concat(F.array(F.lit(-1)), breaks, F.array(F.size(other))), between)


def _merged(runs: Column) -> Column:
    """Runs, sorted by start, as the fewest spans."""

    def add(spans: Column, run: Column) -> Column:
        last = F.element_at(spans, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return (
            F.when(F.size(spans) == 0, F.array(run))
            .when(run["start"] > last["end"] + 1, F.concat(spans, F.array(run)))
            .otherwise(F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer)))
        )

    return F.aggregate(runs, F.array().cast("array<struct<start: int, end: int>>"), add)


def without(text: Column, spans: Column) -> Column:
    """The text without the words in the spans; lines of which nothing is left go with their breaks."""
    # Words with the white space after them; white space at the start stands for the empty first word.
    pieces = F.split(text, r"(?<=\s)(?=\S)", -1)

    def part(pieces: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(pieces, start + 1, F.greatest(end - start, F.lit(0))), "")

    def mark(removed: Column) -> Column:
        """What stays of removed words: the end of their last line, if they reach it, or that they crossed lines."""
        ending = F.regexp_extract(removed, r"\n\s*\z", 0)
        return F.concat(F.lit(GONE), F.when((ending != "") | ~removed.contains("\n"), ending).otherwise("\n"))

    def cut(pieces: Column) -> Column:
        kept = F.transform(spans, lambda s, i: F.concat(part(pieces, F.coalesce(F.get(spans, i - 1)["end"] + 1, F.lit(0)), s["start"]), _bound(part(pieces, s["start"], s["end"] + 1), mark)))
        return F.concat(F.array_join(kept, ""), part(pieces, F.element_at(spans, -1)["end"] + 1, F.size(pieces)))

    left = F.filter(line_chunks(_bound(pieces, cut)), lambda line: ~line.contains(GONE) | (F.trim(F.replace(line, F.lit(GONE), F.lit(""))) != ""))
    return F.replace(F.array_join(left, "\n"), F.lit(GONE), F.lit(""))


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").count().where("count > 1").select("hash")


def _sources(texts: DataFrame) -> DataFrame:
    """Where texts may repeat earlier ones: ``doc``, ``start``, and as ``other`` the words at the first occurrence."""
    found = stored(texts.select("doc", F.inline(boundaries(F.col("text")))), "boundaries")
    places = found.join(_repeated(found), "hash", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("places"))
    around = stored(texts.join(places.hint("shuffle_hash"), "doc").select("doc", F.inline(chunks(F.col("text"), F.col("places")))), "chunks")
    firsts = around.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # In a text that repeats itself word by word, the first occurrence stays whole.
    later = around.join(firsts, "hash").where(f"doc != first.doc OR start >= first.start + {CHUNK_WORDS}")
    shift = (F.col("start") - F.col("first.start")).alias("shift")
    # The chunks found lie within a boundary's reach of the passage's ends.
    aligned = later.groupBy("doc", F.col("first.doc").alias("source"), shift).agg(
        F.greatest(F.min("start") - BOUNDARY_WORDS, F.lit(0), F.col("shift")).alias("start"), (F.max("start") + CHUNK_WORDS + BOUNDARY_WORDS).alias("end")
    )
    aligned = stored(aligned, "aligned-chunks")
    # Only sources are split into words, and each of them once.
    origins = texts.withColumnRenamed("doc", "source").join(aligned.select("source").distinct().hint("shuffle_hash"), "source", "left_semi")
    origins = origins.select("source", words(F.col("text")).alias("words"))
    other = F.slice("words", F.col("start") - F.col("shift") + 1, F.col("end") - F.col("start"))
    # One word over and over is fill, which stays unless another text has it too.
    is_fill = (F.col("doc") == F.col("source")) & (F.size(F.array_distinct("other")) == 1)
    return aligned.join(origins, "source").select("doc", "source", "start", other.alias("other")).where(~is_fill).drop("source")


def remove_repeated_chunks(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with every repeated passage removed but its first occurrence, by ``key`` and place.

    A passage is any run of ``PASSAGE_WORDS`` words or more. Documents without
    repeated passages keep their text byte for byte, NULL included; one that
    consists of them alone ends up empty. Rows with the same key count as one
    document, whose text is that of any of them; a row without a key loses
    nothing. All columns stay.
    """
    body, name = F.col(f"`{text}`"), F.col(f"`{key}`")
    sources = _sources(documents.where(name.isNotNull()).select(name.alias("doc"), body.alias("text")))
    sources = stored(sources.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("start", "other")).alias("__sources")), "repeated-words")
    own = F.flatten(_bound(words(body), lambda w: F.transform("__sources", lambda s: equal_runs(w, s["start"], s["other"]))))
    left = _bound(_merged(F.array_sort(own)), lambda spans: F.when(F.size(spans) > 0, without(body, spans)).otherwise(body))
    columns = [F.when(F.col("__doc").isNull(), body).otherwise(left).alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns]
    return documents.join(sources.hint("shuffle_hash"), name == F.col("__doc"), "left").select(*columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after the removal of passages repeated elsewhere."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    before = documents.withColumn("n_chars_before", F.coalesce(F.length("text"), F.lit(0)).cast("bigint"))
    return remove_repeated_chunks(before).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint"))
