"""Graph measures on small graphs with known answers, with hubs split over many parts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import graph as g


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def vertices(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "node_id bigint")


def test_a_hub_is_spread_over_tasks(spark):
    arcs = edges(spark, [(1, i) for i in range(2, 3002)] + [(5, 6)])
    dealt, hubs = g.split_hubs(arcs, 100)
    assert [tuple(r) for r in hubs.collect()] == [(1, 30)]
    dealt = dealt.repartition(16, "src", "part").withColumn("task", F.spark_partition_id())
    sizes = {r["task"]: r["count"] for r in dealt.where("src = 1").groupBy("task").count().collect()}
    assert len(sizes) >= 8 and sum(sizes.values()) == 3000 and max(sizes.values()) < 1000


def test_results_do_not_depend_on_the_parts(spark):
    rng = random.Random(1)
    pairs = [(1, i) for i in range(2, 200)] + [tuple(sorted(rng.sample(range(1, 200), 2))) for _ in range(300)]
    arcs = edges(spark, pairs)
    state = vertices(spark, range(1, 200)).select(F.col("node_id").alias("id"), F.lit(0).alias("value"))
    depths = [sorted(map(tuple, g.propagate(state, arcs, lambda d: d + 1, edges_per_part=n).collect())) for n in (7, 10**6)]
    ranks = [{r[0]: round(r[1], 9) for r in g.pagerank(arcs, tol=1e-6, edges_per_part=n).collect()} for n in (7, 10**6)]
    assert depths[0] == depths[1] and ranks[0] == ranks[1]


def test_round_limit_of_a_chain_and_a_cycle(spark):
    chain = [(1, 2), (2, 3), (3, 4)]
    ids = vertices(spark, range(1, 5))
    assert dict(map(tuple, g.longest_path_depth(ids, edges(spark, chain), max_iter=3).collect())) == {1: 0, 2: 1, 3: 2, 4: 3}
    for arcs, limit in ((chain, 2), (chain + [(4, 1)], 9)):
        with pytest.raises(RuntimeError):
            g.longest_path_depth(ids, edges(spark, arcs), max_iter=limit)


def test_neighbours_are_aggregated_at_either_or_both_ends(spark):
    people = spark.createDataFrame([(1, 30), (2, 20), (3, None), (4, 50)], "node_id bigint, age int")
    arcs = edges(spark, [(1, 2), (1, 3), (2, 4), (2, 4), (9, 1)])
    got = lambda *args, **to: dict(map(tuple, g.aggregate_neighbors(people, arcs, *args, **to).collect()))
    assert got(F.count, to_src=F.lit(1)) == {1: 2, 2: 2, 9: 1}
    assert got(F.max, to_dst=F.col("src_age")) == {2: 30, 3: 30, 4: 20}
    assert got(F.sum, to_src=F.col("dst_age"), to_dst=F.col("src_age")) == {1: 20, 2: 30 + 100, 3: 30, 4: 40, 9: 30}
    with pytest.raises(ValueError):
        got(F.max)


def test_steps_match_breadth_first_search(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(45)] + [(50 + i, 51 + i) for i in range(12)] + [(50, 3), (7, 7)]
    ids = sorted({x for p in pairs for x in p} | {99})
    near = {v: {b if a == v else a for a, b in pairs if v in (a, b) and a != b} for v in ids}
    distance, front = {3: 0}, [3]
    while front:
        front = sorted({w for v in front for w in near[v]} - set(distance))
        distance |= {w: min(distance[v] for v in near[w] if v in distance) + 1 for w in front}
    want = {v: (distance.get(v), min((w for w in near[v] if v in distance and distance[w] == distance[v] - 1), default=None)) for v in ids}
    got = {r[0]: (r[1], r[2]) for r in g.steps_from(vertices(spark, ids), edges(spark, pairs), 3).collect()}
    assert got == want
    with pytest.raises(ValueError):
        g.steps_from(vertices(spark, ids), edges(spark, pairs), 98)


def test_triangles_match_all_triples(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(25), rng.randrange(25)) for _ in range(150)] + [(0, i) for i in range(25)] + [(30, 30), (31, 32)]
    linked = {frozenset(p) for p in pairs if p[0] != p[1]}
    ids = sorted({x for p in pairs for x in p})
    found = [t for t in combinations(ids, 3) if all(frozenset(p) in linked for p in combinations(t, 2))]
    got = {r["vertex"]: r for r in g.triangles(edges(spark, pairs)).collect()}
    assert sorted(got) == ids
    for v in ids:
        n, t = sum(v in p for p in linked), sum(v in x for x in found)
        assert (got[v]["neighbours"], got[v]["triangles"]) == (n, t)
        assert got[v]["clustering"] == (pytest.approx(2 * t / (n * (n - 1))) if n > 1 else None)


def test_pagerank_settles_in_few_rounds(spark):
    """All rank flows in a closed graph, so moves shrink by only 15 percent a round; ordinary rounds alone take more than 50."""
    n = 300
    links = [(0, v) for v in range(1, n)] + [(v, 0) for v in range(1, n)] + [(v, (7 * v) % n) for v in range(1, n)]
    ranks = dict(g.pagerank(spark.createDataFrame(links + [(n, 0)], "src long, dst long"), max_iter=25).collect())
    weights = np.zeros((n + 1, n + 1))
    for src, dst in links + [(n, 0)]:
        weights[dst, src] += 1
    weights /= weights.sum(0)
    exact = np.linalg.solve(np.eye(n + 1) - 0.85 * weights, np.full(n + 1, 0.15))
    exact *= (n + 1) / exact.sum()
    assert max(abs(ranks[v] / exact[v] - 1) for v in range(n + 1)) < 0.01
