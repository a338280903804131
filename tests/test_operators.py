from tracelens.operators.asof import asof_lookup
from tracelens.operators.buckets import split_over_buckets


def test_asof_lookup_by_hand(spark):
    # Facts and probes made up for the test.
    facts = spark.createDataFrame(
        [(1, 10, 0.5), (1, 20, 0.25), (1, 20, 0.75), (1, 30, None), (2, 5, 1.0), (None, 0, 9.0)],
        "m long, t long, cap double",
    )
    probes = spark.createDataFrame(
        [(1, 5, "a"), (1, 10, "b"), (1, 19, "c"), (1, 20, "d"), (1, 99, "e"), (2, 5, "f"), (3, 50, "g")],
        "m long, w long, tag string",
    )
    got = sorted(tuple(r) for r in asof_lookup(probes, facts, "m", "w", "t", "cap", "cap").collect())
    assert got == [
        (1, 5, "a", None),
        (1, 10, "b", 0.5),
        (1, 19, "c", 0.5),
        (1, 20, "d", 0.75),
        (1, 99, "e", 0.75),
        (2, 5, "f", 1.0),
        (3, 50, "g", None),
    ]


def test_split_over_buckets_clips_and_weights(spark):
    rows = spark.createDataFrame(
        [(0, 150, "a"), (90, 210, "b"), (50, 50, "c"), (250, 2**63 - 1, "d")],
        "s long, e long, tag string",
    )
    got = sorted(
        (r.tag, r.bucket_start, r.overlap)
        for r in split_over_buckets(rows, "s", "e", 100, 0, 300).collect()
    )
    assert got == [("a", 0, 100), ("a", 100, 50), ("b", 0, 10), ("b", 100, 100), ("b", 200, 10), ("d", 200, 50)]
