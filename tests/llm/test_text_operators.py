"""Text operators against brute force, exact round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tracelens.llm import ledger, shingle_join
from tracelens.llm.additive_model import AdditiveModel
from tracelens.llm.language import LanguageModel, learn_languages, predicted_language
from tracelens.llm.line_chunks import line_chunks, remove_repeated_chunks
from tracelens.llm.piece_transducer import PieceTransducer
from tracelens.llm.pieces import MODEL, decoded, encoded
from tracelens.llm.quality import MEASURES, text_measures
from tracelens.llm.shingle_join import shingle_components
from tracelens.llm.spot_signatures import fingerprint, likeness, signatures
from tracelens.llm.token_counts import VOCABULARY, token_counts
from tracelens.llm.wrappers import main_text, page_tree, tree_match

ODD = [None, "", " ", "a", "\n\n", "word " * 3000, "x" * 3000, "日本語 テキスト 😀", "a\tb\r\nc  d", "\x00\x01"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts, extra="n int, component int, hash string"):
    rows = [(i, t, 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def test_pieces_equal_the_library_and_decode_exactly(spark):
    model = open(tokenizer(MODEL), "rb").read()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    rng = random.Random(1)
    texts = [t for t in ODD if t] + [" " * k for k in range(40)] + ["".join(rng.choices("theinra  .\n1é=", k=60)) for _ in range(300)]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text).tolist()) == text
    found = frame(spark, ODD).withColumn("e", encoded(spark, F.col("text"), tokenizer(MODEL)))
    rows = found.withColumn("back", decoded(spark, F.col("e.pieces"), tokenizer(MODEL))).collect()
    assert [r.back for r in sorted(rows)] == ODD and all(r.e.exact for r in rows[1:])


def test_tokens_of_lines_and_sections_add_up(spark):
    rows = frame(spark, [*ODD, "one two\nthree"]).withColumn("c", token_counts(spark, F.col("text"), tokenizer(VOCABULARY))).collect()
    for row in rows:
        assert sum(s.n_tokens for s in row.c.sections) == row.c.n_tokens and row.c.outside == 0
        assert "".join(row.text[s.start : s.end] for s in row.c.sections) == (row.text or "") if row.text else not row.c.sections
    parts = F.expr("array(struct(0 AS start, 2 AS end), struct(2 AS start, 3 AS end))")
    row = frame(spark, ["hello world"]).withColumn("c", token_counts(spark, F.col("text"), tokenizer(VOCABULARY), parts)).first()
    # "hello" starts in the first section and runs on; " world" starts in none.
    assert [s.n_tokens for s in row.c.sections] == [1, 0] and row.c.outside == 1


def test_language_of_held_out_rows(spark):
    rng = random.Random(2)
    words = {"en": "the of and tion ing with that".split(), "de": "der und ung keit sch mit über".split()}
    make = lambda lang: " ".join("".join(rng.choices(words[lang], k=rng.choice([1, 2]))) for _ in range(30))
    known = spark.createDataFrame([(make(k), k) for k in words for _ in range(40)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = learn_languages(known)
    asked = [(make(k), k) for k in words for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    rows = spark.createDataFrame(asked, "text string, want string").withColumn("p", predicted_language(spark, model, F.col("text"))).collect()
    assert all(r.p.lang == r.want and 0 <= r.p.score <= 1 for r in rows)
    assert predicted_language(spark, learn_languages(known.limit(0)), F.col("text")) is not None


def test_languages_are_learned_from_few_texts_beside_many_copies(spark):
    rng = random.Random(6)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=2)) for _ in range(n))
    en, de = "the of and tion ing with that".split(), "der und ung keit sch mit über".split()
    known = [(make(en, 30), "en") for _ in range(20)] + [(make(en, 400), "en")] * 3000
    known += [(make(de, 20_000), "de") for _ in range(12)] + [("12 34 !", "none")] * 5
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"), sample_chars=3000)
    assert model.languages == ["de", "en"] and min(model.bits) > 11
    found = model.predict(pa.array([make(en, 30), make(de, 30)], pa.large_string())).to_pylist()
    assert [f["lang"] for f in found] == ["en", "de"]
    tiny = LanguageModel({"en": make(en, 300), "tiny": "q"})
    assert tiny.predict(pa.array([make(en, 30)], pa.large_string())).to_pylist()[0]["lang"] == "en"


def test_additive_model_learns_single_features_and_pairs():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    for labels in (x[:, 0] > 0.6, (x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)):
        model = AdditiveModel(x[:3000], labels[:3000].astype(float))
        assert ((model.score(x[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95
    assert AdditiveModel(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]
    measures = text_measures(pa.array(["", "a a a b", "A!"], pa.large_string())).to_pylist()
    assert not any(measures[0]) and measures[1][MEASURES.index("repeated_next")] == 0.5 and measures[2][MEASURES.index("upper_share")] == 1


def test_ledger_scans_each_content_once_and_finds_all_secrets(spark, tmp_path):
    # None of these is a real credential.
    made_up = ["token=abcdefgh", 'é Password": "s3cret/x" and AKIA' + "A1" * 8, "f" * 24 + " token=ab token: abcdef", "key " + "0" * 23]
    folder = f"{tmp_path}/ledger"
    texts = [*ODD, *made_up, made_up[0]]
    rows = ledger.scan_secrets(frame(spark, texts), folder).collect()
    for row in rows:
        want = []
        for kind, (_, pattern, group, least) in enumerate(ledger.RULES):
            want += [(m.start(), kind, m.end()) for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least]
        assert [tuple(s) for s in row.secrets] == sorted(want)
    entries = spark.read.parquet(folder)
    assert entries.count() == len({t or "" for t in texts})
    again = ledger.scan_secrets(frame(spark, [*texts, "new one"]), folder)
    assert again.count() == len(texts) + 1 and spark.read.parquet(folder).count() == entries.count() + 1


def test_repeated_passages_go_but_their_first_copy(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"start\n{passage}\nend", f"{passage}", f"other\n{passage}", "short\nshort", "short\nshort", *ODD]
    rows = {r.doc_id: r.text for r in remove_repeated_chunks(frame(spark, texts)).collect()}
    assert rows[0] == texts[0] and rows[1] == "" and rows[2] == "other"
    assert [rows[i] for i in range(3, len(texts))] == texts[3:]
    rng = random.Random(4)
    many = ["\n".join(rng.choices(["a b", "c", "", passage], k=rng.choice([1, 5, 40]))) for _ in range(50)]
    for row in frame(spark, many).withColumn("c", line_chunks(F.col("text"))).collect():
        assert "\n".join(row.c) == row.text


def test_passages_go_from_the_middle_of_different_paragraphs(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = own("p", 51)
    texts = [f"{own(k, 70)} {passage} {own(k + 'x', 9)}.\n\n {own(k + 'y', 60)}  end" for k in "abc"] + [own("p", 49)]
    rows = {r.doc_id: r.text for r in remove_repeated_chunks(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(4)] == [texts[0], *[t.replace(passage + " ", "") for t in texts[1:3]], texts[3]]


def test_passages_of_short_lines_go_as_a_whole(spark):
    texts = []
    for lengths in ([10] * 6, [20] * 3, [12, 26, 17]):
        passage = "\n".join(" ".join(f"{len(lengths)}-{n}-{i}-{k}" for k in range(n)) for i, n in enumerate(lengths))
        texts += [f"own {len(texts)} {k}\n{passage}\n{k} last {len(texts)}" for k in "ab"]
    rows = {r.doc_id: r.text for r in remove_repeated_chunks(frame(spark, texts)).collect()}
    for i in range(0, len(texts), 2):
        lines = texts[i + 1].split("\n")
        assert rows[i] == texts[i] and rows[i + 1] == f"{lines[0]}\n{lines[-1]}"


def test_signatures_tell_how_much_text_is_shared(spark):
    a = "the quick fox of the north ran to a cold river and it slept by the warm fire"
    pairs = [(a, a, 1.0), (a, None, 0.0), (None, "", 1.0), (a, "menu home about", 0.0), ("Ein Wort", "ein  wort!", 1.0)]
    found = spark.createDataFrame(pairs, "a string, b string, want double")
    x, y = signatures(F.col("a")), signatures(F.col("b"))
    for row in found.select("want", likeness(x, y).alias("near"), (fingerprint(x) == fingerprint(y)).alias("same")).collect():
        assert row.near == row.want and row.same == (row.want == 1.0)


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    base = [str(rng.random()) for _ in range(120)]
    texts = []
    for _ in range(120):
        words = list(base[: rng.choice([6, 60, 120])])
        for _ in range(rng.choice([0, 1, 2, 5])):
            words[rng.randrange(len(words))] = str(rng.random())
        texts.append(" ".join(words))
    texts += [*ODD, "A b", "a  B", "a b c", texts[0]]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = sorted(shingle_components(frame(spark, texts)).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, label)]
    assert shingle_components(frame(spark, texts).limit(0)).count() == 0


def test_repeated_rows_do_not_add_to_an_overlap(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 shingles each, 87 are shared: a similarity of 0.77.
    other = words[:91] + [f"x{i}" for i in range(13)]
    rows = [(0, " ".join(words)), (0, " ".join(words)), (1, " ".join(other))]
    found = shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0), (0, 0), (1, 1)]


def test_marking_many_values_takes_little_more_memory_than_the_bitmap(spark):
    tracemalloc.start()
    try:
        _, bitmap = shingle_join._bitmap(spark.range(100_000).toDF("doc"), 100_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.bitwise_count(bitmap.value).sum() > 95_000
    assert peak < 6 * bitmap.value.nbytes


def test_sketches_never_differ_more_than_their_sets(spark):
    sizes = [1, 60, 64, 65, 100, 128, 130, 250, 300]
    texts = pa.array([" ".join(f"w{i}" for i in range(n + 4)) for n in sizes], pa.large_string())
    text_of, hashes = shingle_join.shingle_sets(texts)
    found = shingle_join.sketches(text_of, hashes, np.bincount(text_of)).to_pylist()
    rows = [(sizes[i], sizes[j], found[i], found[j]) for i in range(len(sizes)) for j in range(len(sizes))]
    pairs = spark.createDataFrame(rows, "m int, n int, a array<bigint>, b array<bigint>")
    # Each set holds all smaller ones, so two sets differ in as many shingles as their sizes.
    differing = shingle_join._differing_bits(F.col("a"), F.col("b"))
    near = pairs.where("2 * least(m, n) >= greatest(m, n)").select("m", "n", differing.alias("bits")).collect()
    assert near and all(r.bits <= abs(r.m - r.n) for r in near)


def test_main_text_without_template_and_frame(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><div id=top>Our site</div>"
        "<ul class='main-menu'><li>Home<li>About</ul><div><h1>Title {0}</h1><p>One&nbsp;&amp; <b>t</b>wo {0}<p>Three<br>four {0}</div>"
        "<div class=comments><p>Nice {0}</div><footer>(c) {0}</footer>"
    )
    rows = [(i, "https://Made-up.example/a", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", ""), (10, "x", "<p>a<div>b")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(8)] == [f"Title {i} One & two {i} Three four {i}" for i in range(8)]
    assert (found[8], found[9], found[10]) == ("", "", "a b")
    a = page_tree([{"path": "/0:a/0:b", "digest": "1"}, {"path": "/0:a/1:c", "digest": "2"}])
    b = page_tree([{"path": "/0:a/0:c", "digest": "3"}])
    assert tree_match(a, a) == 4 and tree_match(a, b) == 3


def test_articles_that_most_pages_of_a_host_carry_stay_whole(spark):
    page = "<body><div>Our site</div><article><h1>Title</h1><p>One<p>Edited {0}<p>Three</article>"
    rows = [(i, "https://made-up.example/a", page.format(i)) for i in range(8)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title One Edited {i} Three" for i in range(8)}


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article class="post no-comments"><p>One</article>', "One"),
        ('<div class="layout has-sidebar"><p>One<div class="left sidebar">No</div></div>', "One"),
        ('<article><p>One<div class="social-history"><p>Two</div></article>', "One Two"),
        ('<article><p>One <span class="advert">buy <span>now</span></span>two</p><p>Three</article>', "One two Three"),
        ('<p>One <b class="ad">buy</p><p>Two <b id="title">three</b></p><div class="commentList">No</div>', "One Two three"),
    ],
)
def test_names_tell_what_is_not_text(spark, page, text):
    assert main_text(spark.createDataFrame([(1, "x", page)], "page_id long, url string, html string")).first().text == text


@pytest.mark.parametrize("text", ODD)
def test_long_and_odd_texts_have_measures(text):
    assert len(text_measures(pa.array([text or ""], pa.large_string())).to_pylist()[0]) == len(MEASURES)
