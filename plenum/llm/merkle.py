"""Hash-tree manifest of a dataset: one root for all rows, and a proof for each row.

Rows are leaves, in order of their id, of one binary tree per group; the trees'
roots are the leaves of a top tree. Every node carries the interval of leaves
that it covers. A node's ancestors are those whose intervals contain its own,
and the interval that it leaves of its parent's names its sibling.

Levels are taken in bands. Nodes of a band whose intervals share a block of
leaves meet in one small group, so no step depends on the size of a tree, and a
row meets one group per band instead of one node per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum.llm.frames import keep, load

#: Levels of a band: a group holds 2 to the power of this many nodes of its lowest level.
BAND_LEVELS = 10

STEPS = "array<struct<left: string, right: string>>"
_NODE = "tree string, size long, level int, start long, end long, digest string"


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its size in bytes and its text, a null as a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str, steps: str) -> Column:
    """The root that a leaf's digest leads to over the siblings on its way up."""
    return F.aggregate(steps, F.col(leaf), lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``start``, the number of leaves of their tree before each, ``end`` and ``size`` of the tree."""
    order = ["tree", *order]
    rows = keep(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("at", F.monotonically_increasing_id()), "leaves-in-order")
    task, tree = F.shiftright("at", 33), Window.partitionBy("tree")  # the bits above number the tasks
    runs = rows.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    runs = keep(runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")),
                "runs-of-leaves")
    start = F.col("at") + F.col("shift")
    return (rows.withColumn("task", task).join(runs, ["tree", "task"])
            .withColumns({"start": start, "end": start + 1, "level": F.lit(0)}).drop("task", "at", "shift"))


def _parents(low: int, high: int):
    """Function that adds the levels above ``low``, up to ``high`` or the root, over the nodes of one group."""
    def build(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("start")
        tree, size = nodes["tree"].iloc[0], int(nodes["size"].iloc[0])
        start, digest, found = nodes["start"].to_numpy(), nodes["digest"].tolist(), []
        for level in range(low + 1, min(high, (size - 1).bit_length()) + 1):
            start = start[::2]
            digest = [_hash("".join(digest[i:i + 2])) for i in range(0, len(digest), 2)]
            found.append(pd.DataFrame({"tree": tree, "size": size, "level": level, "start": start,
                                       "end": np.minimum(start + (1 << level), size), "digest": digest}))
        return pd.concat(found) if found else pd.DataFrame(columns=names)

    names = [f.split()[0] for f in _NODE.split(", ")]
    return build


def _siblings(low: int):
    """Function that gives the nodes of one group their siblings on the way up, from the intervals of the nodes above."""
    def attach(nodes: pa.Table, above: pa.Table) -> pa.Table:
        levels, top = above.filter(pc.is_null(above["steps"])), above.filter(pc.is_valid(above["steps"]))
        place = nodes["start"].to_numpy()
        own = nodes.sort_by("start")
        starts, ends, digests = (own[c].to_numpy() for c in ("start", "end", "digest"))
        left, right = [], []
        level_of = levels["level"].to_numpy()
        for level in range(low + 1, int(level_of.max(initial=low)) + 1):
            parents = levels.filter(pa.array(level_of == level)).sort_by("start")
            new = tuple(parents[c].to_numpy() for c in ("start", "end", "digest"))
            node = np.searchsorted(starts, place, "right") - 1
            parent = np.searchsorted(new[0], place, "right") - 1
            before, behind = new[0][parent] < starts[node], ends[node] < new[1][parent]
            left.append(np.where(before, digests[node - 1], ""))
            right.append(np.where(behind, digests[np.minimum(node + 1, len(digests) - 1)], ""))
            starts, ends, digests = new
        for step in top["steps"][0].as_py():
            left.append(np.full(len(place), step["left"], object))
            right.append(np.full(len(place), step["right"], object))
        flat = [pa.array(np.stack(x, 1).ravel() if x else [], pa.string()) for x in (left, right)]
        offsets = pa.array(np.arange(len(place) + 1, dtype=np.int32) * len(left))
        steps = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(flat, ["left", "right"]))
        nodes = nodes.drop_columns(["block"]).append_column("steps", steps)
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([top[name][0].as_py()] * len(place), pa.string()))
        return nodes

    return attach


class _Trees:
    """The nodes of one tree per value of ``tree``, over leaves with a ``digest``."""

    def __init__(self, leaves: DataFrame, order: list[str], band: int):
        self.leaves, self.band = _in_order(leaves, order), band
        largest = self.leaves.agg(F.max("size")).first()[0] or 0
        self.nodes = []  # of each band, without its lowest level
        while len(self.nodes) * band < max(1, (largest - 1).bit_length()):
            low = len(self.nodes) * band
            self.nodes.append(keep(self._lowest(len(self.nodes)).select("tree", "size", "start", "digest").groupBy(
                "tree", F.shiftright("start", low + band)).applyInPandas(_parents(low, low + band), _NODE), "nodes"))

    def _lowest(self, number: int) -> DataFrame:
        """The nodes from which a band climbs, of trees that reach above them."""
        low = number * self.band
        return self.leaves if not number else self.nodes[number - 1].where((F.col("level") == low) & (F.col("size") > 1 << low))

    def roots(self) -> DataFrame:
        """The root of each tree; a lone leaf is one itself."""
        found = self.leaves.select("tree", "size", "start", "end", "digest")
        for nodes in self.nodes:
            found = found.unionByName(nodes.select(*found.columns))
        return found.where((F.col("start") == 0) & (F.col("end") == F.col("size"))).select("tree", "size", "digest")

    def proved(self, above: DataFrame) -> DataFrame:
        """The leaves with ``steps``: their siblings up to the tree's root, then the steps that ``above`` has for it."""
        lower = None
        for number in reversed(range(len(self.nodes))):
            low, high = number * self.band, (number + 1) * self.band
            block = F.shiftright("start", high).alias("block")
            tops = above.where((F.col("size") <= 1 << high) & (F.col("size") > (1 << low if number else 0)))
            tops = tops.withColumn("start", F.lit(0).cast("long"))
            if lower is not None:
                tops = tops.unionByName(lower.select(*tops.columns))
            upper = self.nodes[number].select("tree", block, "level", "start", "end", "digest").unionByName(
                tops.select("tree", block, "steps", "subroot", "root"), allowMissingColumns=True)
            lowest = self._lowest(number)
            kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lowest.schema)
            lower = lowest.withColumn("block", block).groupBy("tree", "block").cogroup(
                upper.groupBy("tree", "block")).applyInArrow(
                _siblings(low), f"{kinds}, steps {STEPS}, subroot string, root string")
            lower = keep(lower, "proofs") if number else lower
        return lower


def row_proofs(documents: DataFrame, fields: Sequence[Column], found: Sequence[Column] | None = None,
               id_col: str = "doc_id", group_col: str = "lang", band: int = BAND_LEVELS) -> DataFrame:
    """The place of every row in the manifest.

    Returns the id, ``leaf`` (digest of the row's ``fields``), ``found`` (the
    same of other values, such as those of a copy to be checked), ``steps``
    (left and right sibling of each node from the leaf up to the root, empty
    where there is none), ``subroot`` of the row's group and ``root``. Rows
    without an id come first in their group, rows that repeat an id are
    ordered by their digests, and rows without a group form the first group.
    An empty table has no root and gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # a dash comes first
    leaf = row_digest(*fields)
    leaves = keep(documents.select(
        group.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"),
        (row_digest(*found) if found else leaf).alias("found"), F.monotonically_increasing_id().alias("row")), "leaves")
    trees = _Trees(leaves, ["id", "digest", "row"], band)
    groups = trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("size").alias("group_size"), "digest")
    top = _Trees(groups, ["group"], band)
    nothing = F.array().cast(STEPS).alias("steps")
    above = top.roots().select("tree", "size", nothing, F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = keep(top.proved(above).select(F.col("group").alias("tree"), F.col("group_size").alias("size"), "steps",
                                          F.col("digest").alias("subroot"), "root"), "groups")
    return trees.proved(above).select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "found", "steps",
                                      "subroot", "root")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest's root, and show that altered ones fail.

    To try the proofs, one document in seven gets a wrong length before it is
    folded up to the root again.
    """
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 0
    wrong = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    proofs = row_proofs(load(spark, folder, "documents"), list(fields.values()), list((fields | {"n_chars": wrong}).values()))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded("found", "steps").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
