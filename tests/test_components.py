"""Connected components against a plain union-find."""

import random

from pricelens.operators.components import connected_components


def expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def test_components(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1070)]
    star = [(5000, 5000 + i) for i in range(1, 200)]
    sparse = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    edges = chain + star + sparse + [(9, 9), (7777, 7777), (None, 3), (-5, 12), (-5, 12)]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "u long, v long"))
    assert {r.node: r.component for r in found.collect()} == expected(edges)
    assert found.count() == len(expected(edges))


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0
