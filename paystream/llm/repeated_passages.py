"""Remove passages that repeat anywhere in the corpus, keeping their first occurrence.

Every string of ``LENGTH`` bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one) marks its bytes for removal.

Method: threshold-bounded interval expansion. Suffixes of candidate text are
sorted and their common prefixes derived breadth first on the Burrows-Wheeler
transform: the intervals of suffixes that share a prefix are extended by the
letter in front, level by level, and the search stops at ``LENGTH``. Suffixes
not separated by then share a passage.

Sorting the suffixes of a whole corpus in one place does not scale, so text is
first dealt out such that equal passages meet: every window of ``LENGTH`` bytes
is represented by the least hash among its ``GRAM``-byte strings (its anchor),
and neighbouring windows with one anchor form a segment. Segments that equal an
earlier one are removed as a whole by counting alone. Only anchors with
segments that differ need the suffix search, over one copy of each segment;
where an anchor has more than ``MOST_SEGMENTS`` of them, its windows are
compared one by one through a combining aggregate instead, which gives the same
result without gathering them in one task.

Defined results: a null text is empty and loses nothing; rows that repeat id
and text count as one document and get the same result; a null id sorts behind
all others; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.llm.words import Block, blocks, mixed

LENGTH = 100
GRAM = 40
MOST_SEGMENTS = 5_000
BLOCK = 1 << 18  # bytes worked on together: small enough for a processor's cache

_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 31) - 1)
_LAST_ID = (1 << 63) - 1


def _grams(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 4, 8, 16, 32 and 64 bytes."""
    found, size, h = {}, 1, data.astype(np.uint64) + np.uint64(1)
    while size < 64 and len(h) > size:
        h = h[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + h[size:]
        size *= 2
        found[size] = h
    return found


def _joined(parts: dict[int, np.ndarray], sizes: tuple[int, ...], n: int) -> np.ndarray:
    """Hashes of the first ``n`` strings whose length is the sum of ``sizes``."""
    out, at = np.zeros(n, np.uint64), 0
    for size in sizes:
        out = out * np.uint64(pow(_STEP, size, 1 << 64)) + parts[size][at : at + n]
        at += size
    return mixed(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(block: Block) -> tuple[np.ndarray, ...]:
    """Segments of a block of texts: text, start in it, windows, anchor hash, hash of the whole segment."""
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    parts = _grams(block.data)
    grams = _joined(parts, (32, 8), len(block.data) - GRAM + 1)
    # the position in the low bits makes the leftmost of equal strings the least
    anchor = (_least((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[:n]
    valid = np.arange(n) + LENGTH <= block.offsets[text + 1]
    begins = valid.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(begins)
    # windows are numbered without gaps inside a text, and a text's valid ones come first
    counts = np.diff(np.cumsum(valid)[starts] - 1, append=int(valid.sum()))
    whole = _joined(parts, (64, 32, 4), n)
    content = mixed(whole[starts] * np.uint64(3) + whole[starts + counts - 1] + counts.astype(np.uint64))
    return text[starts], starts - block.offsets[text[starts]], counts, grams[anchor[starts]].view(np.int64), content.view(np.int64)


def repeated_starts(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Group every position of ``data`` by the ``length`` bytes that follow: equal numbers, equal strings.

    The suffixes are sorted by doubling the bytes compared. The last but one
    sort leaves intervals of suffixes that share ``size`` bytes; ``parted[i]``
    says that suffix ``i`` and the one before it are known to differ. From
    there the common prefixes grow byte by byte: an interval of suffixes that
    share a prefix is extended by the letter in front of it: two neighbours with
    the same first letter part at ``level + 1`` if the suffixes behind that
    letter parted by ``level``.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n].astype(np.uint64)
    order, size = np.argsort(key, kind="stable"), 8
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
    shared, coarse = 1, data
    while size < length:
        shared, coarse = size, rank.copy()
        behind = np.zeros(n, np.int64)
        behind[: max(n - size, 0)] = rank[size:] + 1
        pair = rank * (n + 1) + behind
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
        size *= 2
    place = np.empty(n + 1, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    place[n] = -1  # behind the last letter
    follower = place[order + 1]
    first = coarse[order]
    parted = np.ones(n, bool)
    parted[1:] = first[1:] != first[:-1]
    open_ = np.flatnonzero(~parted)
    known = np.zeros(n + 1, np.int32)  # known[i + 1]: partings up to suffix i
    for _ in range(shared, length):
        if not len(open_):
            break
        np.cumsum(parted, out=known[1:])
        low, high = follower[open_ - 1], follower[open_]
        apart = (known[np.maximum(low, high) + 1] > known[np.minimum(low, high) + 1]) | (low < 0) | (high < 0)
        parted[open_[apart]] = True
        open_ = open_[~apart]
    groups = np.empty(n, np.int64)
    groups[order] = np.cumsum(parted)
    return groups


def _cut_segments(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK):
                text, start, count, anchor, content = segments(block)
                rows = pa.array(text + block.first_row)
                columns = [pa.array(anchor), pa.array(content), batch.column("id").take(rows), batch.column("mark").take(rows), pa.array(start * 128 + count)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "id", "mark", "place"])

    return docs.select("id", "mark", "text").mapInArrow(cut, "anchor long, content long, id long, mark long, place long")


def _copied(groups: np.ndarray, ids: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows equal one that starts earlier."""
    order = np.lexsort((starts, marks, ids, groups))
    later = np.zeros(len(groups), bool)
    later[order[1:]] = groups[order[1:]] == groups[order[:-1]]
    return later


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that start earlier elsewhere, among segments that come sorted by anchor."""

    def spans(rows: list[dict]) -> pa.RecordBatch:
        texts = [np.frombuffer(r["data"], np.uint8) for r in rows]
        sizes = np.array([len(t) for t in texts])
        groups = repeated_starts(np.concatenate(texts))
        windows = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        ids, marks, first = (np.array([r[c] for r in rows], np.int64) for c in ("id", "mark", "start"))
        start = first[row] + inside
        later = _copied(groups[(np.cumsum(sizes) - sizes)[row] + inside], ids[row], marks[row], start)
        row, start = row[later], start[later]
        begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        ends = np.append(begins[1:], len(row)) - 1
        return pa.RecordBatch.from_pydict({"id": ids[row[begins]], "mark": marks[row[begins]], "start": start[begins], "end": start[ends] + LENGTH})

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= BLOCK and row["anchor"] != held[-1]["anchor"]:
                yield spans(held)
                held, size = [], 0
            held.append(row)
            size += len(row["data"])
    if held:
        yield spans(held)


def _texts_of(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of segments given by ``id, mark, place, anchor``."""
    wanted = places.groupBy("id", "mark").agg(F.collect_list(F.struct("anchor", "place", "many")).alias("places"))
    rows = docs.select("id", "mark", F.encode("text", "UTF-8").alias("text")).dropDuplicates(["id", "mark"]).join(wanted, ["id", "mark"])
    each = rows.select("id", "mark", "text", F.explode("places").alias("p"))
    start, count = F.floor(F.col("p.place") / 128).cast("int"), (F.col("p.place") % 128).cast("int")
    return each.select("p.anchor", "p.many", "id", "mark", start.cast("long").alias("start"), F.substring("text", start + 1, count + LENGTH - 1).alias("data"))


def _one_by_one(texts: DataFrame) -> DataFrame:
    """The same spans for anchors with very many segments, by comparing windows in an aggregate."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("data") - LENGTH))
    windows = texts.select("id", "mark", "start", "data", at.alias("at")).select(
        F.struct("id", "mark", (F.col("start") + F.col("at")).alias("start")).alias("w"), F.unhex(F.md5(F.substring("data", F.col("at") + 1, F.lit(LENGTH)))).alias("text")
    )
    firsts = windows.groupBy("text").agg(F.min("w").alias("first"))
    later = windows.join(firsts, "text").where("w > first")
    return later.select("w.id", "w.mark", "w.start", (F.col("w.start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id, mark, start, end`` of repeated bytes (spans may overlap), for ``docs`` with ``id, mark, text``."""
    runs = _cut_segments(docs)
    again = tables.keep(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "passage-anchors")
    met = tables.keep(runs.join(again, "anchor"), "passage-segments")
    kinds = met.groupBy("anchor", "content").agg(F.min(F.struct("id", "mark", "place")).alias("first"))
    kinds = tables.keep(kinds, "passage-kinds")
    start = F.floor(F.col("place") / 128)
    copies = met.join(kinds, ["anchor", "content"]).where(F.struct("id", "mark", "place") > F.col("first")).select(
        "id", "mark", start.alias("start"), (start + F.col("place") % 128 + LENGTH - 1).alias("end")
    )
    many = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("many")).where("many > 1")
    texts = tables.keep(_texts_of(kinds.join(many, "anchor").select("anchor", "many", "first.*"), docs), "passage-texts")
    few = texts.where(F.col("many") <= MOST_SEGMENTS).repartition("anchor").sortWithinPartitions("anchor")
    found = few.drop("many").mapInArrow(_search, "id long, mark long, start long, end long")
    rest = _one_by_one(texts.where(F.col("many") > MOST_SEGMENTS))
    return copies.union(found).union(rest)


def _cut_out(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``data`` without ``spans`` (which may overlap), and the number of runs removed."""
    kept, runs, at = [], 0, -1
    for start, end in sorted(spans):
        if start > at:
            kept.append(data[max(at, 0) : start])
            runs += 1
        at = max(at, end)
    kept.append(data[max(at, 0) :])
    return b"".join(kept), runs


def _without(batches: Iterator[pa.RecordBatch], with_kept: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("spans")
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_pylist()
        flat = lists.flatten()
        spans = zip(flat.field("start").to_pylist(), flat.field("end").to_pylist())
        out = []
        for text, many in zip(batch.column("text"), sizes):
            data = text.as_py().encode()
            kept, runs = _cut_out(data, list(itertools.islice(spans, many))) if many else (data, 0)
            out.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept if with_kept else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every document.

    ``kept`` holds the bytes that stay; it is null unless ``with_kept``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    # neighbouring segments overlap: join the spans of a document before they travel with its text
    spans = tables.keep(repeated_spans(docs), "passage-spans")
    before = Window.partitionBy("id", "mark").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.distinct().withColumn("reach", F.max("end").over(before)).where("reach IS NULL OR end > reach")
    lists = fresh.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.join(lists, ["id", "mark"], "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(functools.partial(_without, with_kept=with_kept), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 100 bytes and more leaves of every document."""
    return remove_repeats(tables.read(spark, tables_dir, "documents"), with_kept=False).drop("kept")
