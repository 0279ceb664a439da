"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Method: risk-controlled thresholds. Every rule rejects documents on which one
statistic is above a cutoff. Cutoffs are set per rule and stratum (language)
from documents with a quality label, dealt into two parts by their id:

* the first part proposes the cutoff that best separates bad from good, where
  a good document lost weighs as much as ``GOOD_WEIGHT`` bad ones kept;
* the second part, the holdout, tests cutoffs from the most lenient to the
  proposed one and keeps the last at which the exact binomial (Clopper-Pearson)
  upper bound of the share of good documents rejected is within ``risk``.

Testing in this fixed order and stopping at the first failure needs no
correction within a rule; over all rules and strata the error level is divided
by their number, so that with probability ``1 - error`` every rule keeps its
promise at once. A rule without enough labelled documents to prove a cutoff
rejects nothing in that stratum.

Labels are counted in a fixed grid of cutoffs, so what reaches the driver does
not grow with the number of labels or documents.

Defined results: a null or empty text has no words and fails the base rules; a
null language is a stratum of its own; repeated rows are judged alike; labels
for unknown ids and null labels are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.llm.words import blocks, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"

#: Error level for all promises together, and the share of good documents a rule may reject.
ERROR = 0.05
RISK = 0.02
GOOD_WEIGHT = 10
GRID = 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The statistic of each rule, between 0 and 1, higher for worse documents.
RULES = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "word_length": "least(word_chars / n_words, 100) / 100",
}

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?;:=_~^\"'/\\+@{}[]()")] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
# bytes that begin a code point outside white space
_CHAR = np.ones(256, bool)
_CHAR[0x80:0xC0] = False
_CHAR[list(SPACE.encode())] = False


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """How many words stand in a run of ``size`` words that the text holds at least twice."""
    runs = windows(words, size)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[again + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines), len(lines) - len(set(lines))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("_text")
        for block in blocks(texts):
            rows = len(block.offsets) - 1
            words, begins = block.words()
            lines = [repeated_lines(t or "") for t in texts.slice(block.first_row, rows).to_pylist()]
            columns = [
                np.diff(begins),
                block.per_text(_CHAR[block.data]),
                block.per_text(_SYMBOL[block.data]),
                np.array([again for _, again in lines]),
                np.array([repeated_words(words[a:b]) for a, b in zip(begins, begins[1:])]),
                block.per_text(_CAPITAL[block.data]),
                block.per_text(_MARK[block.data]),
                np.array([n for n, _ in lines]),
            ]
            kept = batch.slice(block.first_row, rows)
            yield pa.RecordBatch.from_arrays(
                [kept.column("doc_id"), kept.column("_stratum"), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "_stratum", *COUNTS, "n_capitals", "n_marks", "n_lines"],
            )


def profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, the base verdict, and each rule's statistic."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("_stratum"), F.col(text_col).alias("_text"))
    counts = ", ".join(f"{c} long" for c in [*COUNTS, "n_capitals", "n_marks", "n_lines"])
    counted = rows.mapInArrow(_profiles, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, _stratum string, {counts}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumns({name: F.when(F.col("n_words") > 0, F.expr(rule)) for name, rule in RULES.items()})


def upper_bound(rejected: int, n: int, error: float) -> float:
    """The exact binomial upper confidence bound of a rate seen ``rejected`` times in ``n``."""
    if rejected >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(rejected + 1)]
    low, high = rejected / n, 1.0
    for _ in range(60):
        p = (low + high) / 2
        if p in (0.0, 1.0):
            break
        tail = sum(math.exp(c + k * math.log(p) + (n - k) * math.log1p(-p)) for k, c in enumerate(logs))
        low, high = (p, high) if tail > error else (low, p)
    return high


def proven_cutoff(cells: pd.DataFrame, error: float, risk: float) -> int | None:
    """The grid cell above which one rule may reject in one stratum, or None.

    ``cells`` holds ``cell, holdout, good, n``: labelled documents per grid
    cell of the statistic, part and label.
    """
    table = np.zeros((2, 2, GRID + 1), np.int64)
    for cell, holdout, good, n in cells[["cell", "holdout", "good", "n"]].itertuples(index=False):
        table[int(holdout), int(good), int(cell)] += int(n)
    above = table[..., ::-1].cumsum(-1)[..., ::-1]
    above = np.concatenate([above[..., 1:], np.zeros((2, 2, 1), np.int64)], -1)  # documents above each cell
    bad, good = table[0, 0].sum(), table[0, 1].sum()
    if not bad or not good:
        return None
    gain = above[0, 0] / bad - GOOD_WEIGHT * above[0, 1] / good
    best = np.flatnonzero(gain == gain.max())
    if gain.max() <= 0:
        return None
    proposed = int(best[len(best) // 2])  # the middle of the gap between good and bad
    tested, proven = int(table[1, 1].sum()), None
    for cell in range(GRID, proposed - 1, -1):
        if tested == 0 or upper_bound(int(above[1, 1][cell]), tested, error) > risk:
            break
        proven = cell
    return proven


def cutoffs(profiles: DataFrame, labels: DataFrame, error: float = ERROR, risk: float = RISK) -> list[tuple[str | None, str, float]]:
    """The proven cutoffs as ``(stratum, rule, cutoff)``. ``labels`` has ``doc_id, good`` (1 or 0)."""
    labels = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", "good").distinct()
    labelled = profiles.where("NOT base_failed").join(labels, "doc_id")
    cells = (
        labelled.select("_stratum", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).cast("int").alias("holdout"),
                        F.expr("stack({}, {}) AS (rule, value)".format(len(RULES), ", ".join(f"'{r}', {r}" for r in RULES))))
        .groupBy("_stratum", "rule", "holdout", "good", F.ceil(F.least(F.col("value"), F.lit(1.0)) * GRID).cast("int").alias("cell"))
        .agg(F.count(F.lit(1)).alias("n"))
        .toPandas()
    )
    groups = cells.groupby(["_stratum", "rule"], dropna=False)
    found = []
    for (stratum, rule), part in groups:
        cell = proven_cutoff(part, error / groups.ngroups, risk)
        if cell is not None:
            found.append((stratum if isinstance(stratum, str) else None, rule, cell / GRID))
    return found


def judge(profiles: DataFrame, found: list[tuple[str | None, str, float]]) -> DataFrame:
    """Add ``kept``: whether a document passes the base rules and every cutoff of its stratum."""
    rejected = F.lit(False)
    for stratum, rule, cutoff in found:
        rejected = rejected | (F.col("_stratum").eqNullSafe(F.lit(stratum)) & F.coalesce(F.col(rule) > cutoff, F.lit(False)))
    return profiles.withColumn("kept", ~F.col("base_failed") & ~rejected)


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document; ``labels`` has ``doc_id, quality`` (1: good)."""
    profiles = tables.keep(profile(docs), "quality-profiles")
    found = cutoffs(profiles, labels.select("doc_id", F.col("quality").alias("good")))
    return judge(profiles, found).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    passed = verdicts(docs, labels).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    return rows.join(passed, rows["_id"].eqNullSafe(passed["_id"]), "left_semi").select("_row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the base rules and the proven cutoffs keep."""
    return verdicts(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
