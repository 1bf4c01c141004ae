"""Trees, proofs and verdicts against a plain recursive version."""

import hashlib

from wxlake.llm import merkle_manifest as M


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top of a list of digests, and per leaf its (left, right) siblings on each level."""
    paths, spot = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spot):
            start = at // 16 * 16
            paths[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])))
            spot[i] = at // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    """rows: (doc_id, source, lang, n_chars, text)."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (order(r[1]), order(r[0]), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    done = {source: climb([leaf(r) for r in held]) for source, held in groups.items()}
    root, above = climb([subroot for subroot, _ in done.values()])
    return [(r[0], r[1], leaf(r), done[s][0], root, own + up)
            for (s, held), up in zip(groups.items(), above) for r, own in zip(held, done[s][1])]


def made_rows():
    """Made-up rows: one group of over 256 rows, small ones, a lone row, no source, repeated rows."""
    rows = [(i * 7 % 600, "big", "en", 3, f"Text {i}") for i in range(600)]
    rows += [(i, f"s{i % 18}", None, i, "Ünï" * i) for i in range(1000, 1060)]
    rows += [(5, None, "de", None, None), (None, None, "de", 1, ""), (6, "", "de", 0, ""), (9, "one", "x", 1, "B")]
    return rows + [(9, "two", "x", 1, "B"), (9, "two", "x", 1, "B"), (9, "two", "x", 1, "A"), (4, "é", "x", 1, "A"), (4, "z", "x", 1, "A")]


def test_manifest_equals_plain_version(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "extra") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, tree string").repartition(7)
    manifest = M.build_manifest(docs)
    got = [(r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in manifest.collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert all(r.verified for r in M.verified_rows(manifest).collect())


def test_changed_rows_are_found(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.selectExpr("*", "lower(text) AS arrived")
    got = M.verified_rows(M.build_manifest(docs, received={"text": "arrived"})).collect()
    same = sorted((r[0], r[1], r[4] is None or r[4] == r[4].lower()) for r in rows if r[0] is not None and r[1])
    assert sorted((r.doc_id, r.source, r.verified) for r in got if r.doc_id is not None and r.source) == same


def test_single_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    only = M.build_manifest(docs).first()
    assert only.leaf == only.subroot == only.root == leaf((1, "a", "en", 1, "x")) and only.path == []
    assert M.verified_rows(M.build_manifest(docs.limit(0))).collect() == []
