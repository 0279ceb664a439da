"""Find near-duplicate documents: a Jaccard join on word shingles, and its connected classes.

Method: grouped prefix join. A document is the set of its 5-word shingles. All
sets are sorted by one global order, rare shingles first; two sets that are
similar enough must share several shingles within a short prefix. Documents
with identical prefix and size collapse into one group, only groups meet in
the join, and the members of the group pairs that remain are verified on their
full sets.

Large families of near copies would still meet in all pairs. The join
therefore runs in two steps. First every group is verified against one hub, the
group it shares most of its prefix with, which already connects families.
Then all pairs that may still be similar *and* lie in different components are
verified. Pairs inside a component cannot change the result, so no link is
lost.

The global order puts frequent shingles last, so those of a widely shared
passage leave the prefixes of texts that have little else in common. Every task
counts its own documents' shingles; the most frequent ones of all tasks are
known everywhere by rank, the others follow their hash. The counts only steer
the work; the result does not depend on them.

Two similar sets share almost everything, so the first shingle they share must
stand early in both. Only pairs that meet in such a place leave the join;
members of a family that are too different do not meet all others.

Defined results: a null or empty text has no shingles and links with nothing;
rows that share an id count as one document for links; a null id takes part
only through documents with the same set; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.llm.words import blocks, mixed, windows
from paystream.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles whose rank every task knows.
RANKED = 1 << 18
#: Shingles a task counts at once.
COUNTED = 1 << 22
#: How many shingles two similar sets must share within their prefixes.
SHARED = 4

_FREQUENT = np.uint64(1 << 63)
# keeps short texts apart from shingles of full length
_SHORT = np.array([0, *np.random.default_rng(5).integers(1, 1 << 63, 64)], np.uint64)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a word sequence; a shorter sequence is one shingle as a whole."""
    if 0 < len(words) < size:
        return mixed(windows(words, len(words)) ^ _SHORT[len(words)])
    return np.unique(windows(words, size))


def _each_set(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in blocks(batch.column("text")):
        words, begins = block.words(fold_case=True)
        for a, b in zip(begins, begins[1:]):
            yield shingles(words[a:b])


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles, sorted by hash, with their ranks: the rarest has rank 0."""

    def repeated(found: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(values[often].astype(np.int64)), pa.array(counts[often])], names=["shingle", "k"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in _each_set(batch):
                held.append(found)
                size += len(found)
                if size >= COUNTED:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    totals = tables.keep(
        docs.select("text").mapInArrow(count, "shingle long, k long").groupBy("shingle").agg(F.sum("k").alias("k")), "shingle-counts"
    )
    # how many shingles have about each count tells from which count on they are few enough to be sent around
    level = F.floor(8 * F.log2("k")).cast("int")
    few, least, thin = 0, None, 1
    for size in sorted(totals.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        few += size["n"]
        if least is not None and few > RANKED:
            break
        least, thin = size["level"], -(-few // RANKED)
    if least is None:
        return np.empty((2, 0), np.uint64)
    # thinned out only if the most frequent ones alone are too many
    top = totals.where((level >= least) & (F.pmod("shingle", F.lit(thin)) == 0)).toPandas().sort_values(["k", "shingle"])
    known = top["shingle"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(known)
    return np.stack([known[order], order.astype(np.uint64)])


def in_order(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The same set as numbers whose order is the global one: hashes of rare shingles, then ranks of frequent ones."""
    known, ranks = frequent
    values = found >> np.uint64(1)
    if len(known):
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        values = np.where(known[at] == found, _FREQUENT | ranks[at], values)
    return np.sort(values)


def prefix_length(n: int) -> int:
    """Any set at least ``PERCENT`` similar shares ``SHARED`` (or all it must share) of the first so many."""
    return min(n, n - -(-n * PERCENT // 100) + SHARED)


def _sets(docs: DataFrame, frequent: np.ndarray, row: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    types = [pa.list_(pa.int64()) if "array" in part else pa.int64() for part in schema.split(",")]
    names = [part.split()[0] for part in schema.split(",")]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = zip(*[row(in_order(found, frequent)) for found in _each_set(part)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", *names]
                )

    return docs.mapInArrow(make, f"doc_id {kind}, {schema}")


def _digest(values: np.ndarray, salt: int) -> int:
    return int(mixed(values + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))


def _summary(values: np.ndarray) -> tuple:
    prefix = values[: prefix_length(len(values))]
    return len(values), _digest(values, 1), _digest(values, 2), _digest(prefix, 3), prefix.astype(np.int64)


def _verified(pairs: DataFrame, docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough; only texts of documents in a pair are read into sets."""
    pairs = tables.keep(pairs, "shingle-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _sets(docs.join(wanted, "doc_id", "left_semi"), frequent, lambda values: (values.astype(np.int64),), "items array<long>")
    sets = tables.keep(sets, "shingle-full")
    left = sets.select(F.col("doc_id").alias("a"), F.col("items").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("items").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - shared
    return tables.keep(pairs.join(left, "a").join(right, "b").where(100 * shared >= PERCENT * union).select(pairs.columns), "shingle-links")


def _may_match(n: str, m: str) -> F.Column:
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m))


def _needed(n: str, m: str) -> F.Column:
    """How many shingles two similar sets of these sizes share at least."""
    return F.ceil(PERCENT * (F.col(n) + F.col(m)) / (100 + PERCENT))


def _room(x: str, y: str) -> F.Column:
    """Whether similar sets can have this shingle as the first one they share.

    Everything they share then follows it in both. ``n`` is a set's size,
    ``place`` the shingle's place in it and ``most`` how many of its shingles
    may be shared at all.
    """
    sides = [F.least(F.col(f"{s}.n") - F.col(f"{s}.place"), F.col(f"{s}.most")) for s in (x, y)]
    return F.least(*sides) >= _needed(f"{x}.n", f"{y}.n")


def _enough(shared: str, n: str, m: str) -> F.Column:
    """Whether two sets can still be similar that share so many shingles within their prefixes.

    What lies behind a prefix adds at most its own length to the intersection.
    """
    behind = F.greatest(F.lit(0), F.ceil(PERCENT * F.greatest(n, m) / 100) - SHARED)
    return F.col(shared) >= _needed(n, m) - behind


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; the component is its smallest id."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    frequent = frequent_shingles(docs)
    sets = tables.keep(
        _sets(docs, frequent, _summary, "n long, hash_a long, hash_b long, prefix_hash long, prefix array<long>"), "shingle-sets"
    )
    filled = sets.where("n > 0 AND doc_id IS NOT NULL")
    # a member stands for all documents with the same set, a group for all members with the same prefix and size
    members = filled.groupBy("n", "hash_a", "hash_b", "prefix_hash").agg(F.min("doc_id").alias("member"))
    groups = filled.groupBy("n", "prefix_hash").agg(F.min("doc_id").alias("grp"), F.first("prefix").alias("prefix"))
    inside = tables.keep(
        members.join(groups.select("n", "prefix_hash", "grp"), ["n", "prefix_hash"]).select("member", "grp", "n"), "shingle-groups"
    )

    entries = groups.select("grp", F.posexplode("prefix").alias("place", "shingle"))
    common = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    met = tables.keep(entries.join(common, "shingle"), "shingle-entries")

    # the group that shares most with others is the likely original of a family and serves as its hub
    weights = met.groupBy("grp").agg(F.sum("k").alias("weight")).join(inside.where("member = grp").select("grp", "n"), "grp")
    weights = weights.select("grp", F.struct((F.col("weight") / F.col("n")).alias("weight"), "grp", "n").alias("me"))
    weighed = tables.keep(met.select("shingle", "grp").join(weights, "grp"), "shingle-weights")
    hubs = weighed.groupBy("shingle").agg(F.max("me").alias("hub"))
    hub_pairs = (
        weighed.join(hubs, "shingle").where("grp <> hub.grp")
        .groupBy("grp", F.col("me.n").alias("n"), "hub").agg(F.count(F.lit(1)).alias("k")).withColumn("m", F.col("hub.n"))
        .where(_may_match("n", "m")).where(_enough("k", "n", "m"))
        .groupBy("grp").agg(F.max(F.struct("k", "hub")).alias("best"))
        .select("grp", "best.hub.grp")
    )
    first = inside.where("member <> grp").select("member", "grp").union(hub_pairs).toDF("a", "b")
    links = _verified(first, docs, frequent)
    labels = connected_components(links)

    # what may still connect two components
    placed = tables.keep(
        inside.join(labels, inside["member"] == labels["node"], "left").select("member", "grp", "n", F.coalesce("component", "member").alias("part")),
        "shingle-parts",
    )
    parts = placed.select("grp", "n", "part").distinct()
    spots = met.select("shingle", "place", "grp").join(parts, "grp")
    split = spots.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    spots = spots.join(split.select("shingle"), "shingle", "left_semi")
    behind = F.greatest(F.lit(0), F.ceil(F.col("n") * PERCENT / 100) - SHARED)
    spots = spots.withColumn("most", behind + F.count(F.lit(1)).over(Window.partitionBy("grp", "part")))
    across = (
        spots.alias("x").join(spots.alias("y"), "shingle").where("x.part < y.part").where(_may_match("x.n", "y.n")).where(_room("x", "y"))
        .select(F.col("x.grp").alias("x"), F.col("x.part").alias("p"), F.col("y.grp").alias("y"), F.col("y.part").alias("q"))
    )
    within = parts.drop("n").alias("l").join(parts.drop("n").alias("r"), "grp").where("l.part < r.part").select("grp", "l.part", "grp", "r.part").toDF("x", "p", "y", "q")
    one = placed.select(F.col("grp").alias("x"), F.col("part").alias("p"), F.col("member").alias("a"))
    two = placed.select(F.col("grp").alias("y"), F.col("part").alias("q"), F.col("member").alias("b"))
    rest = across.union(within).distinct().join(one, ["x", "p"]).join(two, ["y", "q"]).select("a", "b", "p", "q")
    # only whole components are left to connect, of which few are linked to others
    merged = connected_components(_verified(rest, docs, frequent).select("p", "q"))
    final = placed.join(merged, placed["part"] == merged["node"], "left").select("member", F.coalesce("component", "part").alias("component_id"))
    found = members.join(final, "member").select("n", "hash_a", "hash_b", "component_id")
    rows = sets.select("doc_id", "n", "hash_a", "hash_b")
    return rows.join(found, ["n", "hash_a", "hash_b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every class of near duplicates, with all its columns: that of the smallest id."""
    stay = near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    return rows.join(stay, rows["_id"].eqNullSafe(stay["_id"]), "left_semi").select("_row.*")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates every document belongs to."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
