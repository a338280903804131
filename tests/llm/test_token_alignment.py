"""Token links against a plain restatement that holds the whole corpus."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracelens.llm import token_alignment
from tracelens.llm.token_alignment import BYTE_VOCABULARY, PIECE_MODEL, TokenAlignment, byte_characters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in (BYTE_VOCABULARY, PIECE_MODEL)]
ODD = [None, "", " ", "a", "▁ looks like a space", "<|endoftext|></s>", "  two  spaces \n\n", "naïve café 東京 🙂", "\x00 null", "aa" * 3000, "don't stop, don't"]


def brute_force(texts):
    byte_bpe, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_bpe.encode_special_tokens = True
    characters = byte_characters()

    def spelled(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = byte_bpe.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes = [bytes(characters[c] for c in byte_bpe.id_to_token(i)) for i in a]
        b_bytes = [spelled(pieces.id_to_piece(i)) for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {b" " + text.encode()}:
            rows.append(([], [], [], ""))
            continue
        links, groups, i, j, start = [], [], 0, 0, (0, 0)
        end = [len(a_bytes[0]), len(b_bytes[0])]
        while True:
            if end[0] == end[1]:
                links.append((b[j], a[i]))
                groups.append(",".join(map(str, a[start[0] : i + 1])) + "|" + ",".join(map(str, b[start[1] : j + 1])))
                start = i + 1, j + 1
                if start == (len(a), len(b)):
                    break
            if end[0] <= end[1]:
                i += 1
                end[0] += len(a_bytes[i])
            else:
                j += 1
                end[1] += len(b_bytes[j])
        rows.append((a, b, links, ";".join(groups)))
        counts.update(links)
    best = {}
    for (b, _), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    documents = [
        (len(a), len(b), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), hashlib.sha256(g.encode()).hexdigest() if a else "")
        for a, b, links, g in rows
    ]
    return documents, {(a, b): (n, n == best[b]) for (b, a), n in counts.items()}, [g for *_, g in rows]


@pytest.mark.parametrize("run_documents", [3, 1000])
def test_links_equal_brute_force(spark, monkeypatch, run_documents):
    monkeypatch.setattr(token_alignment, "RUN_DOCUMENTS", run_documents)
    monkeypatch.setattr(token_alignment, "MERGED", 2 if run_documents == 3 else 100)
    rng = random.Random(2)
    words = "The quick brown fox, unbelievably, doesn't reorganise 1234 café tables.\n\tüber Straße".split(" ")
    texts = ODD + [" ".join(rng.choices(words, k=rng.choice([1, 8, 60]))) for _ in range(40)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    found = TokenAlignment(frame, *FILES, keep_groups=True)
    documents, pairs, groups = brute_force(texts)
    rows = sorted(found.documents().collect(), key=lambda r: r.doc_id)
    assert [(r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows] == documents
    assert [r.groups for r in rows] == groups
    assert {(r.a_id, r.b_id): (r.n, r.is_best) for r in found.pairs().collect()} == pairs


def test_no_documents(spark):
    found = TokenAlignment(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert found.documents().count() == 0 == found.pairs().count()
