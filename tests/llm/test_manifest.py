"""The dataset manifest against a tree built row by row in plain Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tunekiln.llm import manifest

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, received_text string, "
          "root string, slot0 string, tree long")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes, fanout):
    """The top of the tree over ``nodes``, and each node's path."""
    paths = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, united = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            above.append(digest(*run))
            united.append([m for group in members[start:start + fanout] for m in group])
            for at, group in enumerate(members[start:start + fanout]):
                for m in group:
                    paths[m].append((run[:at], run[at + 1:]))
        nodes, members = above, united
    return nodes[0], paths


def brute_force(rows, fanout):
    leaves = sorted(((r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(*r[:5]), r)
                     for r in rows), key=lambda x: x[:5])
    groups = [list(g) for _, g in groupby(leaves, key=lambda x: x[:2])]
    trees = [grow([x[4] for x in g], fanout) for g in groups]
    root, tops = grow([t[0] for t in trees], fanout)
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for (*_, leaf, row), path in zip(group, paths):
            path = path + top
            node = leaf_of(*row[:4], row[5])
            for before, after in path:
                node = digest(*before, node, *after)
            out.append((row[0], leaf, subroot, root, digest(*(s for b, a in path for s in [*b, *a])), node,
                        node == root))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in groups of 1 to 70, with nulls, a repeated row and
    a repeated id."""
    sizes = {"big": 70, "one": 1, "Zwei": 2, "é": 9, None: 10, "": 3, "run": 9}
    out, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc = (doc * 31 + 17) % 10_007
            text = None if doc % 11 == 0 else "" if doc % 11 == 1 else f"Text {doc} É"
            received = text.lower() if text and doc % 3 == 0 else text
            out.append((doc, source, None if doc % 5 == 0 else "en", doc % 7 or None, text, received, "x", "y", 1))
    return [*out, out[4], (out[9][0], *out[9][1:4], "other", None, "x", "y", 1), (None, *out[3][1:])]


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_tree_and_proofs(spark, rows, fanout):
    got = manifest.check_received(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout=fanout)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute_force(rows, fanout)))


def test_manifest_keeps_columns_and_accepts_few_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.sha2("source", 256))
    docs = docs.withColumn("leaf", F.coalesce("leaf", F.lit("none")))
    result = manifest.merkle_manifest(docs)
    assert result.columns == [*(c for c in docs.columns if c != "root"), "subroot", "root", "path"]
    assert result.count() == len(rows)
    one = manifest.merkle_manifest(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert manifest.merkle_manifest(docs.limit(0)).count() == 0
