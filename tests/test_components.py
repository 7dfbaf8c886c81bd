import random

from segwise.operators.components import connected_components


def expected(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


def test_chains_stars_and_odd_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 400)]
    rng.shuffle(chain)
    star = [(1000, x) for x in range(1001, 1040)]
    noise = [(rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(90)]
    odd = [(None, 7), (8, 8), (9, None), (100, 101), (100, 101)]
    links = chain + star + noise + odd
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == expected(links)
    assert len(found) == len({r.node for r in found})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
