"""Proofs and versions against a tree built whole in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dimfold.llm import merkle_manifest
from dimfold.llm.merkle_manifest import merkle_manifest as manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("steps", [2, 12])  # blocks of 4 nodes need several storeys
def test_versions_equal_trees_built_anew(spark, steps):
    groups = {None: 1, "": 3, "a": 37, "b": 4, "é": 17}
    rows = [(i, g, _hash(f"{g}{i}"), _hash("new", f"{g}{i}") if i % 3 == 0 else None) for g, n in groups.items() for i in range(n)]
    rows.append((None, "b", _hash("no id"), None))
    found = manifest(spark.createDataFrame(rows[::-1], "id long, group string, leaf string, changed string"), steps).collect()
    assert len(found) == len(rows)

    def tree(changed=None):
        leaves = {g: [(i is not None, i or 0, new if (i, g) == changed else leaf) for i, x, leaf, new in rows if x == g] for g in groups}
        tops = {g: _root([leaf for *_, leaf in sorted(x)]) for g, x in leaves.items()}
        return tops, _root([tops[g] for g in (None, "", "a", "b", "é")])

    tops, root = tree()
    for r in found:
        assert (r.subroot, r.root) == (tops[r.group], root)
        node = r.leaf
        for left, right in r.proof:
            node = _hash(left, node, right)
        assert node == root
        assert r.version_root == (root if r.changed is None else tree((r.id, r.group))[1])
        assert (r.copied is None) == (r.changed is None) and (r.copied is None or (r.copied[0], len(r.copied)) == (r.changed, len(r.proof) + 1))


def test_row_hash_and_empty_table(spark):
    row = spark.createDataFrame([(7, None, "é:", "")], "a int, b string, c string, d string")
    assert row.select(merkle_manifest.row_hash("a", "b", F.col("c"), "d")).first()[0] == _hash("1:7-3:é:0:")
    assert manifest(spark.createDataFrame([], "id long, group string, leaf string, changed string")).count() == 0
