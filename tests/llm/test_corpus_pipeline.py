"""The pipeline over a small corpus made up for the test."""

import random

import corpus_pipeline
from tracelens.llm.storage import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pieces string, found string, Exact int"


def write(spark, root, documents, benchmark):
    rows = [(i, t, "en", "web", len(t or ""), f"own {i}", "own", i) for i, t in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect_and_columns_stay(spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(n))

    clean, passage, near, item = [prose(120) for _ in range(6)], prose(60), prose(45), prose(20)
    documents = [*enumerate(clean), (10, f"{prose(30)}\n{passage}"), (11, f"{prose(31)}\n{passage}")]
    documents += [(20, near), (21, near + " more"), (30, f"{prose(10)} {item}"), (40, None), (41, ""), (42, "123 456")]
    root = write(spark, f"{tmp_path}/corpus", documents, [("a", item)])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 10, 11, 20]
    assert [found[i].text for i in range(6)] == clean
    assert passage in found[10].text and len(found[11].text.split()) == 31 and found[11].n_chars == len(found[11].text)
    assert all((r.pieces, r.found, r.Exact) == (f"own {i}", "own", i) and r.exact_ and r.pieces_ for i, r in found.items())


def test_no_documents(spark, tmp_path):
    root = write(spark, f"{tmp_path}/empty", [], [])
    found = corpus_pipeline.run(spark, root)
    assert found.count() == 0 and found.columns[:5] == read_table(spark, root, "documents").columns[:5]
