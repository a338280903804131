"""Language identification by cross-parsing.

A suffix automaton of labelled text is built for each language. A new text is
parsed greedily into the longest phrases that occur in that language's sample;
the language whose phrases cost the fewest bits wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.labels import is_held_out
from tracelens.llm.storage import read_table
from tracelens.llm.words import by_slices, text_bytes

UNDETERMINED = "und"
#: Characters of labelled text that each language is learned from.
SAMPLE_CHARS = 30_000
#: Long texts are parsed in pieces of this many letters, side by side.
PIECE = 256
GAP, UNKNOWN = 0, 1
#: Bits that a letter costs which a language's sample lacks: enough to name any character.
UNSEEN_BITS = 20
#: In the table, a step's phrases and unseen letters stand below the next state, each summed over a piece without a carry.
UNSEEN, STATE = 10, 11
STEP = 1 << UNSEEN | 1

PREDICTED = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in sequence:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state != -1:
            target = following[state][symbol]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state != -1 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return following


class LanguageModel:
    """Parses texts against the samples of all languages at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        #: Each code point's class: a gap between words, an unknown letter, or a known letter.
        self.classes = np.zeros(0x110000, np.int32)
        every = np.arange(0x110000, dtype=np.uint32)
        every[0xD800:0xE000] = 0
        for code, character in enumerate(every.tobytes().decode("utf-32-le")):
            if character.isalpha():
                self.classes[code] = UNKNOWN
        for number, letter in enumerate(letters, 2):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.classes[ord(form)] = number
        self.width = len(letters) + 2
        tables, self.starts, self.bits, size = [], [], [], 0
        for language in self.languages:
            sequence = self._letters(samples[language])
            self.starts.append(size)
            self.bits.append(math.log2(len(sequence) + 2))
            tables.append(self._table(suffix_automaton(sequence.tolist()), size))
            size += len(tables[-1])
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int64)
        self.starts = np.array(self.starts, np.int64)

    def _letters(self, text: str) -> np.ndarray:
        classes = self.classes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return classes[(classes != GAP) | (np.concatenate(([GAP], classes[:-1])) != GAP)]

    def _table(self, automaton: list[dict[int, int]], base: int) -> np.ndarray:
        """Next state for each state and letter; low bits tell if the step completes a phrase and if the letter is unseen."""
        width, start = self.width, automaton[0]
        table = np.empty((len(automaton), width), np.int64)
        # No way on: the phrase ends, and the letter starts the next one or is unseen.
        table[0] = [(base + start[c] * width) << STATE if c in start else base << STATE | 1 << UNSEEN for c in range(width)]
        table[1:] = table[0] | 1
        for state, following in enumerate(automaton):
            for letter, target in following.items():
                table[state, letter] = (base + target * width) << STATE
        return table.ravel()

    def predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        characters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))[offsets]
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        classes = self.classes[codes]
        text_start = np.zeros(len(classes) + 1, bool)
        text_start[characters] = True
        after_gap = np.concatenate(([True], classes[:-1] == GAP))[: len(classes)] | text_start[:-1]
        kept = (classes != GAP) | ~after_gap
        bounds = np.concatenate(([0], np.cumsum(kept)))[characters]
        has_letter = np.diff(np.concatenate(([0], np.cumsum(classes != GAP)))[characters]) > 0
        if not self.languages:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(texts), PREDICTED)
        phrases, unseen = self._phrases(classes[kept], bounds)
        bits = phrases * np.array(self.bits)[:, None] + unseen * UNSEEN_BITS
        best = bits.argmin(axis=0)
        score = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
        return pa.array(
            [
                {"lang": self.languages[b] if found else UNDETERMINED, "score": float(s) if found else 0.0}
                for b, s, found in zip(best, score, has_letter)
            ],
            PREDICTED,
        )

    def _phrases(self, letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases and unseen letters that each text takes in each language."""
        pieces = -(-np.diff(bounds) // PIECE)
        text_of = np.repeat(np.arange(len(pieces)), pieces)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[:-1][text_of] + nth * PIECE
        lengths = np.minimum(bounds[1:][text_of] - starts, PIECE)
        order = np.argsort(-lengths, kind="stable")
        text_of, starts, lengths = text_of[order], starts[order], lengths[order]
        states = np.repeat(self.starts[:, None], len(starts), axis=1)
        counts = np.zeros(states.shape, np.int64)
        active = np.searchsorted(-lengths, -np.arange(PIECE), side="left")
        for step in range(int(lengths[0]) if len(lengths) else 0):
            open_ = active[step]
            moved = self.table[states[:, :open_] + letters[starts[:open_] + step]]
            counts[:, :open_] += moved & STEP
            states[:, :open_] = moved >> STATE
        counts += states != self.starts[:, None]
        phrases, unseen = (np.stack([np.bincount(text_of, c, minlength=len(pieces)) for c in part]) for part in (counts & (1 << UNSEEN) - 1, counts >> UNSEEN))
        return phrases, unseen


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample_chars: int = SAMPLE_CHARS
) -> LanguageModel:
    """Build the automata from a sample of at most ``sample_chars`` characters per language.

    Rows without a letter or a language are left out. The sample takes whole
    texts in the order of a hash of the text until it is full, repeated texts
    once, and cuts the last one. Only letters and gaps between words count.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    letters = F.left(F.regexp_replace("text", r"\P{L}+", " "), F.lit(sample_chars))
    rows = rows.select("lang", F.xxhash64("text").alias("hash"), letters.alias("text")).where("trim(text) != ''")
    # Texts of a level and above are those with the smallest hashes; each level holds half as many as the one below.
    at = F.pmod("hash", F.lit(1 << 32))
    level = 32 - F.length(F.bin(at))
    sizes = rows.groupBy("lang", "hash").agg(F.max(F.length("text")).alias("n")).groupBy("lang", level.alias("level")).agg(F.sum("n").alias("n"))
    least: dict[str, int] = {}
    found: dict[str, int] = {}
    for row in sorted(sizes.collect(), key=lambda r: -r.level):
        if found.get(row.lang, 0) < sample_chars:
            found[row.lang] = found.get(row.lang, 0) + row.n
            least[row.lang] = row.level
    if not least:
        return LanguageModel({})
    levels = F.array(*[F.struct(F.lit(k).alias("lang"), F.lit(v).alias("level")) for k, v in least.items()])
    wanted = F.filter(levels, lambda s: s["lang"] == F.col("lang"))[0]["level"]
    sample = rows.where(level >= wanted).select("lang", "text", at.alias("at"))
    texts: dict[str, str] = dict.fromkeys(least, "")
    for row in sorted(sample.distinct().collect(), key=lambda r: (r.at, r.text)):
        texts[row.lang] = (texts[row.lang] + " " + row.text)[:sample_chars]
    return LanguageModel(texts)


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1, the winner's weight among all languages).

    NULL texts and texts without a letter are ``und`` with a score of 0, as is
    every text when no language was learned. Ties go to the first language in
    alphabetical order. Whole texts are parsed, however long.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(shared.value.predict, texts, PREDICTED)

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = learn_languages(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), predicted_language(spark, model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
