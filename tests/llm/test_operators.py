"""The training-data operators against brute force on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.llm import exact_dedup, packing, pseudonyms, quality_rules, repeated_passages, segmentation, sharding, shingle_join, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, _row string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and repeated rows, a row without an id, near copies and one long text."""
    words = [f"w{i}" for i in range(400)]
    draw = random.Random(7)
    base = draw.sample(words, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [(1, None), (2, ""), (3, " ".join(base)), (4, "  \n".join(base)), (5, " ".join(near)), (5, " ".join(near)),
             (6, "two words"), (None, "two words"), (7, " ".join(draw.choices(words, k=9000)))]
    return documents(spark, texts)


def test_exact_dedup(odd):
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(odd).collect()}
    assert {(1, 1, 2, True), (2, 1, 2, False), (6, 6, 2, True), (None, 6, 2, False), (5, 5, 2, True), (5, 5, 2, False)} <= rows
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 5, 6, 7]


def test_near_duplicates(odd):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(odd).collect() if r["doc_id"]}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[6] == (1, 6)
    assert found[3] == found[4] == (116, 3) and found[5][1] == 3 and found[7][1] == 7


def test_near_duplicate_chains(spark):
    """Texts that drift word by word: their ends are linked only through the versions between."""
    draw = random.Random(13)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(5):
        words = draw.choices(vocabulary, k=draw.randint(60, 150))
        for _ in range(14):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
    draw.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((want[a], want[b]))
            want = [low if part == high else part for part in want]
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(documents(spark, enumerate(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_repeated_passages(spark):
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcdeé ", k=n))
    shared = letters(150)
    texts = [(1, letters(80) + shared + letters(90)), (2, shared[20:] + letters(99)), (3, "xyz " * 60), (4, None), (5, shared[:99])]
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[i] = (len(gone), hashlib.sha256(bytes(b for p, b in enumerate(data) if p not in gone)).hexdigest())
    got = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    assert got == want and want[2][0] and want[3][0]


def test_equal_strings_of_a_given_length_share_a_number():
    draw = random.Random(23)
    data = "".join(draw.choices("ab", k=300)) + "ab" * 120
    data = (data + data[40:260] + "a" * 130).encode()
    for length in (9, 64, 100):
        numbers = repeated_passages.repeated_starts(np.frombuffer(data, np.uint8), length)
        by_text, by_number = {}, {}
        for at in range(len(data) - length + 1):
            by_text.setdefault(data[at : at + length], []).append(at)
            by_number.setdefault(numbers[at], []).append(at)
        assert sorted(by_text.values()) == sorted(by_number.values())


def test_shards_are_minimax():
    sizes = [9, 7, 5, 4, 4, 3, 2, 2, 1]
    cuts = itertools.combinations(range(1, len(sizes)), 2)
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)
    assert sharding.smallest_capacity([0, *itertools.accumulate(sizes)], 0, 3) == best


def test_slots_are_gapless(odd):
    rows = sharding.shard_by_bytes(odd, shards=3).collect()
    assert len(rows) == 9
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_best_fit_decreasing_equals_piece_by_piece():
    draw = random.Random(5)
    counts = {n: draw.randint(1, 9) for n in draw.sample(range(1, 65), 30)}
    open_windows = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(open_windows) if room >= length]
            at = min(fits, key=lambda i: open_windows[i]) if fits else len(open_windows)
            open_windows[at:at + 1] = [(open_windows[at] if fits else 64) - length]
    used = {}
    for length, first, last, each, sequence, _ in packing.best_fit_decreasing(counts, 64):
        for k in range(last - first + 1):
            used[sequence + k // each] = used.get(sequence + k // each, 0) + length
    assert sorted(64 - u for u in used.values()) == sorted(open_windows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packed_pieces_equal_the_plain_tokenizer(spark):
    """Every piece carries the checksum of its slice of the whole text's ids, and sequences have no holes."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(17)
    words = ["river.", "it's", "x'll!", "Ça", "va?…", "12.5%", "é!", "ΣΑΣ!", "İ.", "a<|endoftext|>,", "五.", "\u00a0b", "\x1c;", "###", "naïve)"]
    texts = [None, "", "  ", *words, *(" ".join(draw.choices(words, k=k)) for k in (5, 300, 3000)), words[0], words[0]]
    plain, want = Tokenizer.from_file(path), []
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        want += [(i, at, len(ids[at : at + 2048]), zlib.crc32(struct.pack(f"<{len(ids[at : at + 2048])}I", *ids[at : at + 2048])), len(ids)) for at in range(0, len(ids), 2048)]
    rows = packing.packed_documents(documents(spark, enumerate(texts)), path).collect()
    assert sorted((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048


def test_known_words_forget_only_what_is_old(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 2)
    encoded = []
    known = packing.KnownWords(lambda word: encoded.append(word) or word.upper())
    assert [known[w] for w in (b"a", b"b", b"c", b"a", b"d", b"e", b"a")] == [b"A", b"B", b"C", b"A", b"D", b"E", b"A"]
    assert encoded == [b"a", b"b", b"c", b"d", b"e"] and len(known) <= 2


def test_quality_counts(spark):
    text = "a b c\na b c\nx # é"
    row = quality_rules.profile(documents(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert [row[0][c] for c in quality_rules.COUNTS] == [9, 9, 1, 1, 6]
    assert row[1]["n_words"] == 0 and row[1]["base_failed"]


def test_binomial_bound():
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(11)
    plain = ["garden", "river", "window", "paper", "summer", "bread", "music"]
    rows = [(i, " ".join(draw.choices(plain, k=30) + (["nastyword"] if i % 4 == 0 else []))) for i in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert min(scores[i] for i in range(200, 400, 4)) > max(scores[i] for i in range(200, 400) if i % 4)


def test_pseudonyms_keep_format_and_link(spark):
    text = "pay 4111111111111111, or 4111-1111-1111-1111; born 1990-02-28, not 1990-02-31; 10.0.0.1 and 999.1.1.1; +1 (212) 555-0100; 4111111111111112"
    got = pseudonyms.pseudonymised(documents(spark, [(1, text), (2, "x 10.0.0.1"), (3, None)]), "made-up key").orderBy("doc_id").collect()
    new = got[0]["text"]
    assert "4111111111111111" not in new and "1990-02-28" not in new and "555-0100" not in new
    assert "1990-02-31" in new and "999.1.1.1" in new and new.endswith("4111111111111112")
    assert got[1]["text"].split()[1] in new and got[2]["text"] is None


def test_a_missing_secret_is_reported(spark):
    with pytest.warns(UserWarning, match="published key"):
        assert pseudonyms.session_key(spark) == pseudonyms.DEFAULT_KEY
    spark.conf.set(pseudonyms.KEY_SETTING, "made-up key")
    try:
        assert pseudonyms.session_key(spark) == "made-up key"
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_pseudonyms_of_dates_and_telephones_in_other_formats(spark):
    """All values are made up for the test."""
    values = ["31.12.1984", "12/31/1984", "31/12/1984", "1984-12-31", "3.4.1984", "04/03/1984", "+49 30 1234567", "+49301234567", "+33 1 23 45 67 89", "+44 20 7946 0958"]
    kept = ["31.02.1984", "13/13/1984", "1.12.1984.7", "+12 34", "+0 12345678"]
    docs = documents(spark, enumerate([f"on {v}, then" for v in values + kept]))
    got = [r["text"][3:-6] for r in pseudonyms.pseudonymised(docs, "made-up key").orderBy("doc_id").collect()]
    assert got[len(values):] == kept
    new = dict(zip(values, got))
    assert all(v != n for v, n in new.items())
    assert [re.sub(r"\d", "0", new[v]) for v in values if len(v) > 8] == [re.sub(r"\d", "0", v) for v in values if len(v) > 8]
    day, month, year = new["31.12.1984"].split(".")
    assert (new["12/31/1984"], new["31/12/1984"], new["1984-12-31"]) == (f"{month}/{day}/{year}", f"{day}/{month}/{year}", f"{year}-{month}-{day}")
    assert [int(n) for n in new["3.4.1984"].split(".")] == [int(new["04/03/1984"].split("/")[i]) for i in (1, 0, 2)]
    assert new["+49 30 1234567"].replace(" ", "") == new["+49301234567"] and new["+33 1 23 45 67 89"].startswith("+33 ")


def test_dates_are_permuted(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1900-01-01', DATE'2100-12-31')) AS day")
    for form in ("MM/dd/yyyy", "dd/MM/yyyy"):
        new = days.select(pseudonyms.pseudonym(F.date_format("day", form), "made-up key").alias("new"))
        assert new.select(F.count_distinct("new"), F.count(F.to_date("new", form))).first() == (days.count(), days.count())


def test_archives_round_trip(spark, workdir):
    pages = spark.createDataFrame([(1, "u", "abc" * 50), (2, None, "abc" * 50), (3, "v", None), (4, "w", "é\r\n\r\n")], "page_id long, url string, html string")
    files = warc.tables.keep(warc.write_archives(warc.page_chunks(pages, chunk=40), workdir), "files")
    rows = warc.read_archives(files, chunk=40).collect()
    texts = {i: b"".join(bytes(r["data"]) for r in sorted(rows, key=lambda r: r["chunk"]) if r["page_id"] == i).decode() for i in (1, 3, 4)}
    assert texts == {1: "abc" * 50, 3: "", 4: "é\r\n\r\n"}
    assert [(r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows if r["page_id"] == 2] == [("revisit", 1, 150)]


def test_segmentations_are_the_best_and_decode():
    model = segmentation.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["the cat  is", "abcabc de", "漢▁\n x", ""]:
        _, edges = model.lattice(text)

        def totals(end):
            return [0.0] if end == 0 else [t + score for start, score, _ in edges[end] for t in totals(start)]

        ((words, entries),) = model.split([text])
        found = model.n_best(words, entries)
        assert [s for s, _ in found] == pytest.approx(sorted(totals(len(text)), reverse=True)[: model.best])
        ids = [b"".join(taken.get(i, entry[0]) for i, entry in enumerate(entries)) for _, taken in found]
        assert len(set(ids)) == len(found)
        assert all(model.decode(memoryview(i).cast("I").tolist()) == text for i in ids)


def test_every_segmentation_is_returned(spark):
    """Against all ways to cut the text, with their pieces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [(1, "the cat  is"), (2, "漢▁\n xyz"), (3, ""), (4, None), (4, "a"), (None, "the cat")]
    rows = segmentation.encode(documents(spark, texts), path).collect()
    model = segmentation.PieceModel(path)
    got = {(r["doc_id"], model.decode(r["segmentations"][0]["piece_ids"])): r for r in rows}
    assert len(rows) == len(got) == len(texts)
    for i, text in texts:
        _, edges = model.lattice(text or "")

        def ways(end):
            return {(): 0.0} if end == 0 else {ids + piece: t + score for start, score, piece in edges[end] for ids, t in ways(start).items()}

        every, row = ways(len(text or "")), got[i, text or ""]
        found = {tuple(s["piece_ids"]): s["score"] for s in row["segmentations"]}
        assert row["exact"] and len(found) == len(row["segmentations"])
        assert list(found.values()) == pytest.approx(sorted(every.values(), reverse=True)[: model.best])
        assert found == pytest.approx({ids: every[ids] for ids in found})
