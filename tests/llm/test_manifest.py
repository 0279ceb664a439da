"""The Merkle manifest against a plain tree. All texts are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest

from paystream.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def path(tree, place):
    for level in tree[:-1]:
        first = place - place % 8
        yield level[first:place], level[place + 1 : first + 8]
        place //= 8


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_check(rows, now):
    """(id, leaf) -> subroot, root, proof, recomputed root."""
    by_tree = {}
    for r in rows:
        by_tree.setdefault((r[2] is not None, (r[2] or "").encode()), []).append((r[0] is not None, r[0], h(*map(encoded, r))))
    trees = {t: levels([leaf for *_, leaf in sorted(v)]) for t, v in by_tree.items()}
    order = sorted(trees)
    top = levels([trees[t][-1][0] for t in order])
    found = {}
    for rank, t in enumerate(order):
        for place, (_, i, leaf) in enumerate(sorted(by_tree[t])):
            steps = [*path(trees[t], place), *path(top, rank)]
            node = now.get(i)
            for before, after in steps if node else ():
                node = h(*before, node, *after)
            found[i, leaf] = (trees[t][-1][0], top[-1][0], h(*(x for b, a in steps for x in (*b, *a))), node)
    return found


@pytest.mark.parametrize("sizes", [(1,), (8, 1), (9, 64, 1), (4097, 65, 2, 1, 1, 1, 1, 1, 1), (9000, 5)])
def test_equals_plain_tree(spark, sizes):
    langs = [None, "en", "de", "zz", "a", "b", "c", "é", ""]
    rows = [(10_000 * t + i, "s" if i % 7 else None, langs[t], i, f"Text {i} é" if i % 5 else None) for t, n in enumerate(sizes) for i in range(n)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, schema).repartition(4)
    changed = [(*r[:4], (r[4] or "").lower() or None) if r[0] % 3 == 0 else r for r in rows if r[0] % 50 != 7]
    now = {r[0]: h(*map(encoded, r)) for r in changed}
    found = manifest.verified(manifest.build(docs), spark.createDataFrame(changed, schema)).collect()
    assert len(found) == len(rows)
    assert {(r["id"], r["leaf"]): (r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) for r in found} == plain_check(rows, now)
    originals = {r[0]: h(*map(encoded, r)) for r in rows}
    assert all(r["verified"] == (now.get(r["id"]) == originals[r["id"]]) for r in found)


@pytest.mark.parametrize("total", [1, 7, 8, 9, 63, 64, 65, 600, 4096])
def test_positions_are_the_order_of_completion(total):
    """One builder that climbs the whole tree fills the positions one after the other."""
    done = list(manifest.completed([str(i) for i in range(total)], 0, 0, total))
    assert [manifest.position(level, number, total) for level, number, _ in done] == list(range(len(done)))


def test_repeated_and_missing_ids(spark):
    rows = [(1, "s", "en", 1, "a"), (1, "s", "en", 1, "b"), (1, "s", "en", 1, "b"), (None, "s", "en", 1, "c"), (2, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    found = manifest.verified(manifest.build(docs), docs).collect()
    assert len(found) == 5 and all(r["verified"] for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.verified(manifest.build(docs), docs).count() == 0
