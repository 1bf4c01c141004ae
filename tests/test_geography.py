"""Geography jobs against brute-force SQL (all pairs, fine for test-sized dimensions)."""

from __future__ import annotations

import math

import pytest
from wxlake.operators import geo


def _brute_components(rows, link_km):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[2]) - math.radians(a[2])) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, max(0.0, h))))

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if dist(a, b) <= link_km:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {r[0]: find(r[0]) for r in rows}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    groups = {}
    for cid, c in comp.items():
        groups.setdefault(c, []).append(cid)
    return {cid: (min(groups[c]), sizes[c]) for cid, c in comp.items()}


def test_proximity_chain_and_shared_sites(spark):
    # Made-up points: a chain of links 1.5 km apart, a shared coordinate, and a loner.
    step = 1.5 / 111.195
    rows = [(1, 10.0, 20.0, "a"), (2, 10.0 + step, 20.0, "b"), (3, 10.0 + 2 * step, 20.0, "c"),
            (4, 10.0 + 2 * step, 20.0, "d"), (5, 11.0, 20.0, "e")]
    cities = spark.createDataFrame(rows, "city_id long, latitude double, longitude double, name string")
    got = sorted(tuple(r) for r in geo.proximity_components(cities).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1)]
    near = {(r.city_id, r.rank): (r.neighbour_id, r.distance_km) for r in geo.nearest_cities(cities).collect()}
    assert near[(3, 1)] == (4, 0.0) and near[(5, 1)][0] in (3, 4)


def test_proximity_long_chain(spark):
    # Made-up points: one chain of 300 links 1.5 km apart, ids in an order unrelated to position.
    step = 1.5 / 111.195
    rows = [((i * 7919) % 300 + 1, 10.0 + i * step, 20.0, "x") for i in range(300)]
    cities = spark.createDataFrame(rows, "city_id long, latitude double, longitude double, name string")
    got = {tuple(r)[1:] for r in geo.proximity_components(cities).collect()}
    assert got == {(1, 300)}


def test_min_label_components_match_union_find(spark):
    import random
    rng = random.Random(3)
    # Made-up random graphs: isolated nodes, repeated edges, both directions, self loops.
    nodes, edges = [], []
    for g in range(6):
        base = g * 100
        ids = [base + i for i in range(1, rng.randint(2, 60))]
        nodes += ids
        edges += [(rng.choice(ids), rng.choice(ids)) for _ in range(rng.randint(0, 70))]
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = geo.min_label_components(spark.createDataFrame([(x,) for x in nodes], "node long"),
                                   spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.label for r in got.collect()} == {x: find(x) for x in nodes}
