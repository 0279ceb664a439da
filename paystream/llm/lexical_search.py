"""Ranked lexical search: the best documents of a whole table for every query of a set.

Method: hashed max-sketches. What a term adds to a score is its weight times
its impact in the document, which depends only on how often the term occurs
there and on the document's length. Each document folds the impacts of its
terms into a sketch: every term hashes to a cell, and a cell keeps the largest
impact that falls into it. Looking up the terms of all queries at once then
bounds every score from above, without a Python step per term. A task goes
through each query's documents by descending bound and scores them exactly,
until no bound reaches the score of the last place. The few documents left per
task meet in one ranking. The sketch only saves work: cells that terms share
raise a bound, never lower it, so the result is exact for every width.

A term is a run of letters and digits: ASCII ones, of which A-Z are
lower-cased, and all characters beyond ASCII. With N documents that have terms,
L terms in all of them, n terms in one and df documents that hold a term:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    length = 25 + (75 * n * N) div L
    impact = (1000000000 * tf) div (1000 * tf + 8 * length)

A document's score sums weight * impact over the query's terms, repeats included.

Queries are handled in batches of bounded size, each against all documents.

Defined results: a null or empty text has no terms, as document and as query;
a query finds only documents that score above 0, equal scores ordered by id,
rows without an id last; every row is ranked on its own, also when its id or
the query's repeats; empty tables give an empty result.
"""

from __future__ import annotations

import math
import re
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paystream.llm import tables

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
PLACES = 10
#: Text of one batch of queries, whose terms every task holds.
BATCH_BYTES = 4 << 20
#: Cells of a sketch.
CELLS = 1 << 13
#: Numbers a task looks up at once.
LOOKUPS = 1 << 22


def terms(text: bytes | None) -> list[bytes]:
    return TERM.findall((text or b"").lower())


def impact(tf, length: int):
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def query_batches(queries: DataFrame, size: int = BATCH_BYTES) -> Iterator[list[tuple]]:
    """(id, terms) of the queries, in lists that hold about ``size`` bytes of text."""
    batch, held = [], 0
    for item, text in queries.toLocalIterator():
        batch.append((item, Counter(terms(text))))
        held += len(text or b"")
        if held >= size:
            yield batch
            batch, held = [], 0
    yield batch


def corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, all their terms, and for every term of the vocabulary the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch.column("text"):
                found = terms(text.as_py())
                documents += bool(found)
                total += len(found)
                holding.update(vocabulary.keys() & set(found))
        counts = {-2: documents, -1: total} | {vocabulary[t]: k for t, k in holding.items()}
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (counts.keys(), counts.values())], names=["term", "k"])

    rows = docs.select("text").mapInArrow(count, "term long, k long").groupBy("term").agg(F.sum("k").alias("k")).collect()
    holding = {r["term"]: r["k"] for r in rows}
    return holding.pop(-2, 0), holding.pop(-1, 0), holding


class Ranking:
    """The best documents seen so far for every query of a batch."""

    def __init__(self, queries: list[dict[bytes, int]], places: int):
        """``queries`` map each term to its weight times its repeats."""
        self.queries, self.places = queries, places
        self.cells = np.array([crc32(t) % CELLS for q in queries for t in q])
        self.weights = np.array([w for q in queries for w in q.values()], np.int64)
        self.begins = np.cumsum([0, *(len(q) for q in queries[:-1])])
        self.best = [[] for _ in queries]
        self.least = np.ones(len(queries), np.int64)

    def add(self, rows: list[tuple], documents: int, total: int) -> None:
        """Rank further (id, text) rows."""
        counted = [(i, Counter(terms(text))) for i, text in rows]
        lengths = [25 + 75 * counts.total() * documents // total for _, counts in counted]
        sketches = np.zeros((len(rows), CELLS), np.int64)
        for sketch, (_, counts), length in zip(sketches, counted, lengths):
            cells = np.fromiter((crc32(t) % CELLS for t in counts), np.int64, len(counts))
            np.maximum.at(sketch, cells, impact(np.fromiter(counts.values(), np.int64, len(counts)), length))
        bounds = np.add.reduceat(sketches[:, self.cells] * self.weights, self.begins, axis=1)
        for q in np.flatnonzero((bounds >= self.least).any(0)):
            near = np.flatnonzero(bounds[:, q] >= self.least[q])
            for d in near[np.argsort(-bounds[near, q])]:
                if bounds[d, q] < self.least[q]:
                    break
                doc_id, counts = counted[d]
                score = sum(w * impact(counts[t], lengths[d]) for t, w in self.queries[q].items() if t in counts)
                self._place(q, doc_id, score)

    def _place(self, q: int, doc_id, score: int) -> None:
        if score <= 0:
            return
        best = self.best[q]
        insort(best, (-score, doc_id is None, 0 if doc_id is None else doc_id))
        del best[self.places :]
        if len(best) == self.places:
            self.least[q] = -best[-1][0]


def search(docs: DataFrame, queries: DataFrame, places: int = PLACES,
           doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``places`` best documents of every query."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    queries = queries.select(F.col(item_id).alias("item_id"), F.col(text).cast("binary").alias("text"))
    found = [_best_of_batch(docs, batch, places, queries.schema["item_id"].dataType) for batch in query_batches(queries)]
    return reduce(DataFrame.union, found)


def _best_of_batch(docs: DataFrame, batch: list[tuple], places: int, kind) -> DataFrame:
    batch = [(item, counts) for item, counts in batch if counts]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, counts in batch for t in counts}))}
    documents, total, holding = corpus_counts(docs, vocabulary)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for t, i in vocabulary.items()}
    weighted = [{t: k * weight[t] for t, k in counts.items()} for _, counts in batch]
    items = pa.array([item for item, _ in batch], to_arrow_type(kind))
    rows_at_once = max(1, LOOKUPS // max(CELLS, sum(map(len, weighted))))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not weighted or not total:
            return
        ranking, id_type = Ranking(weighted, places), None
        for rows in batches:
            id_type = rows.schema.field("doc_id").type
            for at in range(0, rows.num_rows, rows_at_once):
                part = rows.slice(at, rows_at_once)
                ranking.add(list(zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())), documents, total)
        if id_type is None:
            return
        places_of = [(q, None if missing else i, -score) for q, best in enumerate(ranking.best) for score, missing, i in best]
        number, ids, scores = zip(*places_of) if places_of else ((), (), ())
        number = pa.array(number, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [number, items.take(number), pa.array(ids, id_type), pa.array(scores, pa.int64())], names=["query", "item_id", "doc_id", "score"]
        )

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    best = docs.mapInArrow(rank, f"query int, item_id {kind.simpleString()}, doc_id {id_kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return ranked.select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item, to find where its text has leaked."""
    return search(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
