import duckdb
import pytest

from tracelens.operators.components import connected_components
from tracelens.plans import jobs as jb


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_small_graphs(spark):
    # Graphs made up for the test.
    # A path, a triangle with a tail, a star whose centre is not the minimum,
    # an isolated node and a self loop.
    edges = [(5, 6), (6, 7), (7, 8), (1, 3), (2, 3), (3, 4), (4, 1), (20, 10), (20, 11), (20, 12), (30, 30)]
    nodes = sorted({x for e in edges for x in e} | {40})
    e = spark.createDataFrame(edges, "u long, v long")
    n = spark.createDataFrame([(x,) for x in nodes], "id long")
    got = {r.id: r.component for r in connected_components(n, e).collect()}
    assert got == _union_find(edges, nodes)


def test_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 300, 1)]
    nodes = list(range(301))
    e = spark.createDataFrame(edges, "u long, v long")
    n = spark.createDataFrame([(x,) for x in nodes], "id long")
    got = {r.id: r.component for r in connected_components(n, e).collect()}
    assert set(got.values()) == {0}


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_job_components_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duckdb.sql(
        f"SELECT DISTINCT job_id, machine_id, start_time - start_time % 300000000 "
        f"FROM '{root}/task_usage.parquet' WHERE job_id IS NOT NULL AND machine_id IS NOT NULL "
        f"AND start_time < 9223372036854775807"
    ).fetchall()
    groups = {}
    for job, m, w in rows:
        groups.setdefault((m, w), set()).add(job)
    pairs = []
    for members in groups.values():
        members = sorted(members)
        pairs += [(members[0], j) for j in members[1:]]
    nodes = {j for j, _, _ in rows}
    want = _union_find(pairs, nodes)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = jb.job_machine_components_job(spark, root).collect()
    assert len(got) == len(nodes)
    for r in got:
        assert r.component_id == want[r.job_id]
        assert r.component_size == sizes[want[r.job_id]]
