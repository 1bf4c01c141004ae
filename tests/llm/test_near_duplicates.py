"""Components against a brute-force comparison of all fingerprints."""

import random

import xxhash

from wxlake.llm import near_duplicates as N


def plain_simhash(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return label


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(250)]
        for copy in range(5):
            own = list(base)
            for _ in range(copy):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((len(rows) + 5, " ".join(own)))
    rows += [(900, ""), (901, None), (902, " \n"), (903, "One Two"), (904, "one two"), (5, rows[0][1])]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fp string")
    got = N.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {d: plain_simhash(t or "") for d, t in rows}
    want = brute_components(prints, 3)
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got} == {(d, prints[d], want[d]) for d in prints}
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert N.near_duplicates(docs.limit(0)).collect() == []


def test_large_shards_are_divided_without_losing_links(spark):
    rng = random.Random(9)
    prints = {0}
    while len(prints) < 300:  # a dense family, so that shards overflow a small limit
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints |= {rng.getrandbits(64) for _ in range(100)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    unsigned = (1 << 64) - 1
    pairs = [(r.a & unsigned, r.b & unsigned) for r in N.fingerprint_links(table, 3, shard_limit=20).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    near = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(near)
        for a, b in pairs:
            near[a] = near[b] = min(near[a], near[b])
        if before == near:
            break
    assert near == brute_components({p: p for p in prints}, 3)


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, two, three = ("the quick brown fox jumps over the lazy dog", "rain fell on the old harbour all night", "nobody had expected such a harvest")
    rows = [(1, one, 10), (5, one, 11), (5, two, 12), (5, two, 12), (6, two, 13), (5, three, 14), (None, one, 15), (None, one, 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _unnamed_row int")
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r._unnamed_row for r in kept.collect()) == [10, 12, 14, 15, 16]
