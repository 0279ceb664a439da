"""Operators against plain loops over odd tables, on empty tables, and chained as a pipeline. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from paystream.llm import exact_dedup, packing, pseudonyms, quality_rules, repeated_passages, sharding, shingle_join, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(41)
    parts = ["a", "b", "é", "#x", "<|>", "漢字", " ", "  ", "\n", "\t\n", "\r\n", "\x0b", "\x1c", " ", " "]
    found = [None, "", " ", "\n\n", "a\nb\na\nb\n a", "a a a a"]
    found += ["".join(draw.choices(parts, k=draw.choice([3, 6, 40, 400]))) for _ in range(300)]
    return list(enumerate(found + found[:40]))


def test_quality_counts_of_every_text(spark, texts):
    want = {}
    for i, text in texts:
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[i] = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again),
                   len(words) < 50 or 100 * len(again) > 50 * len(words))
    rows = quality_rules.profile(documents(spark, texts)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == want


def test_copies_among_all_texts(spark, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    rows = exact_dedup.duplicate_groups(documents(spark, texts)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == want


def test_equal_texts_share_a_shard(spark, texts):
    found = {r["doc_id"]: r["shard"] for r in sharding.shard_by_bytes(documents(spark, texts), shards=7).collect()}
    by_text = {}
    for i, text in texts:
        by_text.setdefault(text, set()).add(found[i])
    assert len(found) == len(texts) and all(len(shards) == 1 for shards in by_text.values())


def test_archived_records_of_every_page(spark, texts, workdir):
    first, want = {}, {}
    for i, text in texts:
        data = (text or "").encode()
        kept = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i] = (len(data), digest, *(("response", None) if kept == i else ("revisit", kept)))
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", t) for i, t in texts], "page_id long, url string, html string")
    files = warc.tables.keep(warc.write_archives(warc.page_chunks(pages, chunk=64), workdir), "files")
    rows = warc.read_archives(files, chunk=64, with_data=False).where("last")
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows.collect()} == want


@needs_tokenizer
def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        quality_rules.verdicts(empty, labels),
        quality_rules.keep_good(empty, labels),
        exact_dedup.duplicate_groups(empty),
        exact_dedup.drop_copies(empty),
        shingle_join.near_duplicates(empty),
        shingle_join.drop_near_duplicates(empty),
        repeated_passages.remove_repeats(empty),
        sharding.shard_by_bytes(empty),
        pseudonyms.pseudonymised(empty, "made-up key"),
        packing.packed_documents(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@needs_tokenizer
def test_pipeline_keeps_one_good_version_of_each_document(spark, workdir):
    draw = random.Random(43)
    vocabulary = [f"w{i}" for i in range(900)]
    good = [draw.sample(vocabulary, 120) for _ in range(5)]
    rows = [(i, " ".join(words)) for i, words in enumerate(good)]
    rows += [(10, rows[0][1].replace(" ", "\n")), (11, " ".join(good[1][:60] + ["new"] + good[1][60:]))]  # a copy and a near copy
    rows += [(20, None), (21, "too short"), (22, "again and again " * 40)]
    documents(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, workdir).collect()
    kept = {r["doc_id"] for r in pieces}
    assert {0, 2, 3, 4} <= kept and len(kept & {1, 11}) == 1 and len(kept) == 5
    assert all(sum(p["length"] for p in pieces if p["doc_id"] == i) == next(p["doc_tokens"] for p in pieces if p["doc_id"] == i) for i in kept)
