"""Ranked search against a plain scorer. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from paystream.llm import lexical_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, queries, places=10):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    documents = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, counts in counted:
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if counts[t]:
                    length = 100 - 75 + 75 * counts.total() * documents // total
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                    score += weight * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * length))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        found += [(item, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(sorted(scores)[:places], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "naïve", "中文"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40))).upper() if i % 5 == 0 else ", ".join(draw.choices(words, k=30))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! --"), (303, docs[1][1]), (303, docs[1][1]), (None, docs[1][1]), (304, "w1 " * 9000)]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(25)]
    queries += [(25, None), (26, ""), (27, "unheard"), (28, docs[1][1]), (28, "W1 w1 w2")]
    return docs, queries


def as_table(spark, rows, name):
    return spark.createDataFrame([(i, t, 0.5, "clash") for i, t in rows], f"{name} long, text string, score double, query string").repartition(3)


def results(df):
    return sorted(((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect()), key=str)


def test_equals_plain_scorer(spark, texts):
    docs, queries = texts
    df = lexical_search.search(as_table(spark, docs, "doc_id"), as_table(spark, queries, "item_id"))
    assert df.columns == ["item_id", "rank", "doc_id", "score"]
    # two queries share an id: their results stand side by side
    assert results(df) == plain_ranking(docs, queries)


def test_narrow_sketches_and_small_batches_change_nothing(spark, texts, monkeypatch):
    docs, queries = texts
    batches = list(lexical_search.query_batches(as_table(spark, queries, "item_id").selectExpr("item_id", "cast(text as binary) text"), size=200))
    assert len(batches) > 2 and sum(map(len, batches)) == len(queries)
    monkeypatch.setattr(lexical_search, "CELLS", 4)
    total = sum(len(TERM.findall(t or "")) for _, t in docs)
    ranking = lexical_search.Ranking([{b"w1": 3, b"w2": 5}, {b"w9": 1}], 4)
    rows = [(i, (t or "").encode()) for i, t in docs]
    for at in range(0, len(rows), 50):
        ranking.add(rows[at : at + 50], 300, total)
    for query, best in zip(ranking.queries, ranking.best):
        scores = []
        for i, t in rows:
            counts = Counter(lexical_search.terms(t))
            length = 25 + 75 * counts.total() * 300 // total
            scores.append((-sum(w * lexical_search.impact(counts[q], length) for q, w in query.items() if counts[q]), i is None, i or 0))
        assert best == sorted(s for s in scores if s[0])[:4]


def test_empty_tables(spark, texts):
    docs, queries = texts
    none = as_table(spark, docs, "doc_id").where("false")
    assert lexical_search.search(none, as_table(spark, queries, "item_id")).count() == 0
    assert lexical_search.search(as_table(spark, docs, "doc_id"), as_table(spark, queries, "item_id").where("false")).count() == 0
