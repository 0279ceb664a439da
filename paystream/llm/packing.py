"""Pack tokenised documents into fixed-length training sequences with little padding.

Method: best-fit decreasing. A document longer than a window is first cut into
full windows; what remains is placed, longest piece first, into the open window
with the least room that still holds it, found by a segment tree over the
remaining capacities.

Pieces of one length are interchangeable, so the packing is worked out on the
counts per length (as many numbers as a window has tokens) and gives the exact
best-fit result for all documents at once. Each piece then finds its place by
its number among the pieces of its length; no task ever holds more than a slice
of them.

Defined results: a null or empty text is a document of just the end token; a
null id and repeated rows are packed like any other row; an empty table gives
an empty result.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.llm.ranks import number_within

WINDOW = 2048
END_TOKEN = 1
CACHED_WORDS = 400_000
CACHED_WORD_BYTES = 64


class KnownWords(dict):
    """Token ids by word. A word not met before is encoded when it is looked up.

    Two generations are remembered; the older goes when the newer is full.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= CACHED_WORD_BYTES:
            if len(self) >= CACHED_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins text across
    white space, nor an ASCII letter or digit with the punctuation behind it.

    Such a tokenizer gives the same ids for a text as for its white-space
    separated words one after the other, and for a word as for its body and
    its closing punctuation, so parts met before are looked up.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # special tokens are found in the text as it stands, so their characters never part a word
        special = "".join(token.content for token in self._tokenizer.get_added_tokens_decoder().values())
        self._closing = "".join(c for c in string.punctuation if c not in special).encode()
        self._known = KnownWords(self._encode_word)

    def _encode_word(self, word: bytes) -> bytes:
        body = word.rstrip(self._closing)
        if len(body) < len(word) and body[-1:].isalnum():
            return self._known[body] + self._known[word[len(body) :]]
        (found,) = self._tokenizer.encode_batch_fast([word.decode()], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self._known.__getitem__, text.encode().split()))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that its tasks share the words they have met."""
    return WordTokenizer(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise every text, end it with ``END_TOKEN`` and cut it into pieces of at most ``window`` tokens.

    ``token_ids`` (the piece's ids as little-endian unsigned 32-bit numbers) is filled only ``with_ids``.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, start, length, crc, total, kept = [], [], [], [], [], []
                for i, text in enumerate(part.column("text")):
                    ids = tokenizer.encode(text.as_py() or "") + end
                    for first in range(0, len(ids), 4 * window):
                        piece = ids[first : first + 4 * window]
                        row.append(i)
                        start.append(first // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                        kept.append(piece if with_ids else None)
                columns = [part.column("doc_id").take(pa.array(row, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                           pa.array(crc, pa.int64()), pa.array(total, pa.int64()), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "token_ids"])

    schema = f"doc_id {doc_type}, start long, length long, ids_crc32 long, doc_tokens long, token_ids binary"
    return docs.mapInArrow(pieces, schema)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _mark(self, capacity: int) -> None:
        node = capacity + self.leaves
        self.any_open[node] = bool(self.ranges[capacity])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, capacity: int, first: int, count: int) -> None:
        """Windows ``first`` to ``first + count - 1`` have ``capacity`` tokens left."""
        if count and capacity:
            self.ranges[capacity].append((first, count))
            self._mark(capacity)

    def take(self, capacity: int) -> tuple[int, int]:
        taken = self.ranges[capacity].pop()
        self._mark(capacity)
        return taken

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length``, if any window has it."""
        node = length + self.leaves
        if self.any_open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any_open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any_open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length, longest first, each into the tightest open window.

    Returns runs of pieces ``(length, first, last, each, sequence, offset)``:
    piece number ``k`` of that length, ``first <= k <= last``, goes to window
    ``sequence + (k - first) // each``, behind ``offset`` tokens and the
    ``(k - first) % each`` pieces of the run before it. Once a piece is in, its
    window is the tightest for the next one while it has room, so a run fills
    window after window.
    """
    opened, sequences, runs = OpenWindows(window), 0, []
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            capacity = opened.tightest(length)
            if capacity is None:
                capacity, (first, many) = window, (sequences, -(-left // (window // length)))
                sequences += many
            else:
                first, many = opened.take(capacity)
            each = capacity // length
            full = min(many, left // each)
            offset = window - capacity
            if full:
                runs.append((length, placed, placed + full * each - 1, each, first, offset))
                opened.add(capacity - each * length, first, full)
                placed, left = placed + full * each, left - full * each
            if full < many and left:
                runs.append((length, placed, placed + left - 1, left, first + full, offset))
                opened.add(capacity - left * length, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            opened.add(capacity, first + full, many - full)
    return runs


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``window``."""
    spark = pieces.sparkSession
    pieces = tables.keep(pieces, "pieces")
    # one row per length: at most ``window`` rows
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first long, last long, each long, sequence long, used long"
    # the number of runs depends on the window's length, not on the number of pieces
    runs = F.broadcast(spark.createDataFrame(best_fit_decreasing(counts, window), schema))
    order = [c for c in pieces.columns if c not in ("length", "token_ids")]
    numbered = number_within(pieces, ["length"], order, "_number")
    inside = F.col("_number") - F.col("first")
    return (
        numbered.join(runs, (numbered["length"] == runs["length"]) & F.col("_number").between(F.col("first"), F.col("last")))
        .drop(runs["length"])
        .withColumn("sequence_id", F.col("sequence") + F.floor(inside / F.col("each")))
        .withColumn("offset", F.col("used") + (inside % F.col("each")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``token_ids``, for pieces cut ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_pieces(docs, path).drop("token_ids"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(tables.read(spark, tables_dir, "documents"))
