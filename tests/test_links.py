import random

from ledgerlens.functions.links import smallest_reachable
from ledgerlens.session import Workspace


def components(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_paths_stars_and_random_links(spark):
    rng = random.Random(5)
    path = list(range(100, 140))
    rng.shuffle(path)
    pairs = list(zip(path, path[1:])) + [(7, x) for x in range(200, 260)] + [(1, 1)]
    pairs += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    links = spark.createDataFrame(pairs, "a long, b long")
    got = smallest_reachable(links, Workspace(spark, "links")).collect()
    expected = components([p for p in pairs if p[0] != p[1]])
    assert len(got) == len(expected)
    assert {r["node"]: r["component"] for r in got} == expected


def test_separate_graphs_and_no_links(spark):
    links = spark.createDataFrame([("x", "b", "a"), ("x", "c", "b"), ("y", "c", "d")], "g string, a string, b string")
    got = {tuple(r) for r in smallest_reachable(links, Workspace(spark, "links"), ["g"]).collect()}
    assert got == {("x", "a", "a"), ("x", "b", "a"), ("x", "c", "a"), ("y", "c", "c"), ("y", "d", "c")}
    assert smallest_reachable(links.limit(0), Workspace(spark, "links"), ["g"]).collect() == []
