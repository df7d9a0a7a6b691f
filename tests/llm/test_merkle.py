"""Manifest proofs equal a hash tree built in memory, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from plenum.llm import merkle

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, tree string, steps int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some nodes, and the siblings of each on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            paths[leaf] += [nodes[j] for j in (i ^ 1,) if j < len(nodes)]
        nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    leaf = lambda row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = members, *climb([leaf(r) for r in members])
    root, top = climb([trees[name][1] for name in names])
    return sorted((str(r[0]), leaf(r), trees[name][1], root, sha("".join(path + above)))
                  for name, above in zip(names, top, strict=True)
                  for r, path in zip(trees[name][0], trees[name][2], strict=True))


def proofs(frame, band):
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*fields[:3], F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")), fields[4]]
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return merkle.row_proofs(frame, fields, changed, band=band).withColumns({
        "proof": F.sha2(siblings, 256), "own": merkle.folded("leaf", "steps"), "other": merkle.folded("found", "steps")})


@pytest.mark.parametrize("band", [1, 2, 10])
def test_proofs_equal_a_tree_in_memory(spark, band):
    rows = [(i * 5 % 37, f"s{i % 3}", ("en", "de", "é", "fr")[i * i % 4], i, f"text é {i}", "x", 1) for i in range(37)]
    rows += [(90, None, None, None, None, None, None), (91, "", "", 0, "", "", 0), (92, "a", None, 3, "b" * 5000, "", 0)]
    rows += [(93, "a", "one", 3, "same", "", 0)] * 5 + [(None, "a", "one", 3, "same", "", 0)] * 2 + [(7, "a", "lone", 2, "x", "", 0)]
    found = proofs(spark.createDataFrame(rows, FIELDS), band).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    for r in found:
        assert r.own == r.root
        assert (r.other == r.root) == (r.doc_id is None or r.doc_id % 3 > 0 or r.doc_id == 90)


def test_manifests_of_no_rows_and_of_one(spark):
    one = spark.createDataFrame([(1, "a", "en", 3, "abc", "", 0)], FIELDS)
    assert proofs(one.limit(0), 10).count() == 0
    row = proofs(one, 10).first()
    assert row.root == row.subroot == row.leaf and row.proof == sha("")
