"""Document fingerprints from spot signatures.

Common words such as articles are spread evenly over running text but rare in
menus and lists. Each one anchors a short chain of the content words that
follow it. The set of all chains is the document's fingerprint, and the overlap
of two sets tells how much text two documents share.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au dans du est et il la le les par pas pour que qui sur un une "
    "con de del el en es las los no por se su una y"
).split()
#: Content words in a chain.
CHAIN = 2


def _one_of(words: Iterable[str]) -> str:
    """A pattern for any of some words that branches letter by letter, so that most others fail at once."""
    branches = []
    for letter, group in groupby(sorted(words), key=lambda w: w[0]):
        endings = [w[1:] for w in group]
        longer = [e for e in endings if e]
        rest = f"(?:{_one_of(longer)})" if longer else ""
        branches.append(letter + rest + ("?" if rest and "" in endings else ""))
    return "|".join(branches)


def _chains(text: Column) -> Column:
    """The chains of a text whose words are in lower case with one space after each.

    Common words between the content words of a chain belong to it. A text
    without any common word, as in other languages, has a chain at every word;
    one too short for a chain is a chain by itself.
    """
    anchor = f"(?:{_one_of(ANCHORS)}) "
    anchored = rf"(?<![^ ]){anchor}(?=((?:(?:{anchor})*+[^ ]+ ){{{CHAIN}}}))"
    every = rf"(?<![^ ])(?=((?:[^ ]+ ){{{CHAIN}}}))"
    chains = F.array(text)
    for pattern in (every, anchored):
        chains = _if_any(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), chains)
    return chains


def _if_any(found: Column, otherwise: Column) -> Column:
    return F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, f).otherwise(otherwise))[0]


def signatures(text: Column) -> Column:
    """The sorted set of hashed chains of a text; NULL and texts without a word have none."""
    spaced = F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    words = F.ltrim(F.regexp_replace(spaced, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    none = F.array().cast("array<int>")
    hashed = F.transform(F.array(words), lambda t: F.when(t == "", none).otherwise(F.transform(_chains(t), lambda c: F.hash(c))))
    return F.array_sort(F.array_distinct(hashed[0]))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text: eight hex digits each, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.right(F.concat(F.lit("0000000"), F.hex(s)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)
