"""Merkle manifest of a table: prove that a row is unchanged without reading the others.

Every row is a leaf, the SHA-256 of its fields. The leaves of a language, by
ascending id, form a tree in which every eight neighbouring nodes are hashed
into one; the tops of these trees, by language, form the tree of the root.

Method: postorder append log. Builders take aligned runs of 4096 leaves and
append nodes in the order in which they are complete: a node follows its last
child. The runs' tops go to the next builders in the same way. Where a node
stands in the log follows from the sizes of the subtrees before it:

    leaf i                              i + i div 8 + i div 64 + ...
    node of level k with last leaf e    position of e, plus k

so the siblings that prove a leaf are read by position; no tree is searched.

Digests are lower-case hexadecimal text and are hashed as such. A field is
encoded as ``-`` if null, otherwise as its length in UTF-8 bytes, ``:`` and its
text.

Defined results: a null language is a tree of its own, before the others; rows
with equal ids are ordered by their digests; a lone leaf is the top of its tree
and a lone tree's top the root; an empty table has an empty manifest. When rows
are checked, one that has gone missing has no recomputed root and fails; of
several rows with one id, that which is unchanged counts, else that with the
smallest digest; rows that the manifest lacks are left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.operators.ordering import numbered, placed

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
#: Levels that one builder climbs.
LEVELS = 4
#: Name of the tree over the other trees' tops.
ROOT = ""


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (tree, place, total, id, leaf) and the nodes in ``log`` (tree, layer, builder, position, digest)."""

    leaves: DataFrame
    trees: DataFrame
    log: DataFrame


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def nodes_at(level: int, total: int) -> int:
    """How many nodes a tree of ``total`` leaves has on a level."""
    return -(-total // RUN**level)


def height(total: int) -> int:
    level = 0
    while nodes_at(level, total) > 1:
        level += 1
    return level


def position(level: int, number: int, total: int) -> int:
    """Where node ``number`` of a level stands in the log of a tree with ``total`` leaves."""
    last = min((number + 1) * RUN**level, total) - 1
    place, size = last + level, RUN
    while size <= last:
        place += last // size
        size *= RUN
    return place


def completed(digests: Sequence[str], first: int, level: int, total: int) -> Iterator[tuple[int, int, str]]:
    """(level, number, digest) of the nodes over neighbouring ones of ``level``, in order of completion."""
    top = min(level + LEVELS, height(total))
    runs = [[] for _ in range(top - level)]
    for number, node in enumerate(digests, first):
        at = level
        yield at, number, node
        while at < top:
            run = runs[at - level]
            run.append(node)
            if len(run) < RUN and number < nodes_at(at, total) - 1:
                break
            node = digest("".join(run))
            run.clear()
            at, number = at + 1, number // RUN
            yield at, number, node


def leaf(fields: Sequence[str] = FIELDS) -> Column:
    def encoded(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, fields)), 256)


def _write_log(nodes: DataFrame, layer: int) -> DataFrame:
    """The nodes that builders complete over ``nodes(tree, place, total, digest)``."""
    level = layer * LEVELS

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, builder, total, first = (table.column(c)[0].as_py() for c in ("tree", "builder", "total", "place"))
        done = [n for n in completed(table.column("digest").to_pylist(), first, level, total) if n[0] > level or layer == 0]
        return pa.table({
            "tree": [tree] * len(done),
            "layer": pa.array([layer] * len(done), pa.int32()),
            "builder": [builder] * len(done),
            "position": [position(at, number, total) for at, number, _ in done],
            "digest": [node for _, _, node in done],
            "level": pa.array([at for at, _, _ in done], pa.int32()),
            "place": [number for _, number, _ in done],
            "total": [total] * len(done),
        })

    placed_nodes = nodes.select("tree", F.expr(f"place div {RUN**LEVELS}").alias("builder"), "place", "total", "digest")
    return placed_nodes.groupBy("tree", "builder").applyInArrow(
        build, "tree string, layer int, builder long, position long, digest string, level int, place long, total long"
    )


def _logged(leaves: DataFrame, name: str) -> DataFrame:
    """All nodes of the trees over ``leaves(tree, place, total, digest)``."""
    largest = leaves.agg(F.max("total")).first()[0] or 0
    nodes, layer, log = leaves, 0, None
    while True:
        written = tables.keep(_write_log(nodes, layer), name)
        log = written if log is None else log.union(written)
        layer += 1
        if nodes_at(layer * LEVELS, largest) <= 1:
            return log
        nodes = written.where((F.col("level") == layer * LEVELS) & (F.col("total") > RUN ** (layer * LEVELS)))


def build(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", tree_col: str = "lang") -> Manifest:
    """Write the manifest of a table."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("-"))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf(fields).alias("digest"))
    ordered = tables.keep(placed(rows, ["tree"], ["id", "digest"]), "manifest-order")
    leaves = tables.keep(numbered(ordered, ["tree"], "place", total="total"), "manifest-leaves")
    log = _logged(leaves, "manifest-log")

    tops = log.where(F.col("place") == 0).groupBy("tree").agg(F.max_by("digest", "level").alias("digest"), F.first("total").alias("leaves"))
    tops = numbered(tables.keep(placed(tops, [], ["tree"]), "manifest-tops"), [], "place", total="total")
    trees = tables.keep(tops, "manifest-trees")
    root = _logged(trees.select(F.lit(ROOT).alias("tree"), "place", "total", "digest"), "manifest-root")
    return Manifest(leaves, trees, log.union(root))


def siblings(place: int, total: int, start: int = 0) -> Iterator[tuple[int, range]]:
    """For every level from ``start`` up: the own number there, and the numbers of the run it lies in."""
    for level in range(start, height(total)):
        own = place // RUN**level
        first = own - own % RUN
        yield level, own, range(first, min(first + RUN, nodes_at(level, total)))


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the leaves of a builder need besides the builder's own nodes, by tree and position."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            found = {(r["tree"], position(height(r["total"]), 0, r["total"])), (ROOT, position(height(r["trees"]), 0, r["trees"]))}
            for level, _, run in siblings(r["builder"] * RUN**LEVELS, r["total"], LEVELS):
                found |= {(r["tree"], position(level, n, r["total"])) for n in run}
            for level, _, run in siblings(r["rank"], r["trees"]):
                found |= {(ROOT, position(level, n, r["trees"])) for n in run}
            rows += [(r["tree"], r["builder"], of, at) for of, at in found]
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = pa.string(), pa.int64(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["tree", "builder", "of", "position"])


def _prove(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """Check the leaves of one builder against its nodes and those above."""
    known = dict(zip(zip(nodes.column("of").to_pylist(), nodes.column("position").to_pylist()), nodes.column("digest").to_pylist()))
    runs: dict = {}

    def path(tree: str, place: int, total: int) -> Iterator[tuple[str, str]]:
        for level, own, run in siblings(place, total):
            if (tree, level, run.start) not in runs:
                runs[tree, level, run.start] = [known[tree, position(level, n, total)] for n in run]
            digests = runs[tree, level, run.start]
            yield "".join(digests[: own - run.start]), "".join(digests[own - run.start + 1 :])

    proofs, folded, subroots, roots = [], [], [], []
    above = None
    for r in leaves.drop_columns(["id"]).to_pylist():
        if above is None:
            above = list(path(ROOT, r["rank"], r["trees"]))
            subroot = known[r["tree"], position(height(r["total"]), 0, r["total"])]
            root = known[ROOT, position(height(r["trees"]), 0, r["trees"])]
        steps = [*path(r["tree"], r["place"], r["total"]), *above]
        proofs.append(digest("".join(before + after for before, after in steps)))
        node = r["claim"]
        for before, after in steps if node else ():
            node = digest(before + node + after)
        folded.append(node)
        subroots.append(subroot)
        roots.append(root)
    return pa.table({
        "id": leaves.column("id"), "leaf": leaves.column("digest"),
        "subroot": pa.array(subroots, pa.string()), "root": pa.array(roots, pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def verified(manifest: Manifest, docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id") -> DataFrame:
    """Check a table as it is now against its manifest, each row by its own proof.

    Returns ``id, leaf, subroot, root, proof_sha256`` of every row in the
    manifest, with ``folded_root``, the root that follows from the row as it is
    now, and ``verified``.
    """
    claims = tables.keep(docs.select(F.col(id_col).alias("_id"), leaf(fields).alias("_now")), "manifest-claims")
    same = claims.distinct().withColumn("_same", F.lit(True))
    other = claims.groupBy("_id").agg(F.min("_now").alias("_other"))
    leaves = manifest.leaves
    leaves = leaves.join(same, leaves["id"].eqNullSafe(same["_id"]) & (leaves["digest"] == same["_now"]), "left").drop("_id", "_now")
    leaves = leaves.join(other, leaves["id"].eqNullSafe(other["_id"]), "left")
    ranks = manifest.trees.select("tree", F.col("place").alias("rank"), F.col("total").alias("trees"))
    leaves = leaves.join(ranks, "tree").select(
        "tree", F.expr(f"place div {RUN**LEVELS}").alias("builder"), "place", "total", "rank", "trees", "id", "digest",
        F.when(F.col("_same"), F.col("digest")).otherwise(F.col("_other")).alias("claim"),
    )
    log = manifest.log
    builders = log.where("layer = 0").select("tree", "builder", "total").distinct().join(ranks, "tree")
    wanted = builders.mapInArrow(_wanted, "tree string, builder long, of string, position long")
    above = wanted.join(log.select(F.col("tree").alias("of"), "position", "digest"), ["of", "position"])
    own = log.where(F.col("layer") == 0).where(F.col("tree") != ROOT).select("tree", "builder", F.col("tree").alias("of"), "position", "digest")
    nodes = own.unionByName(above)
    kind = manifest.leaves.schema["id"].dataType.simpleString()
    proven = leaves.groupBy("tree", "builder").cogroup(nodes.groupBy("tree", "builder")).applyInArrow(
        _prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proven.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
