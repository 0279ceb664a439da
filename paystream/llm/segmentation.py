"""Encode texts into the pieces of a SentencePiece model, with the N best segmentations, and decode them.

Method: every piece that matches somewhere in the text is an edge of a lattice.
A forward Viterbi pass gives the best score of every prefix; these scores are an
exact heuristic for an A* search that runs backward from the end and therefore
finds complete segmentations best first.

No piece spans from a letter into the white space behind it, so the lattice
falls apart into one small lattice per word. The Viterbi pass runs over many
words at once and also tells how little each word's second best segmentation
loses. Only the few words of a text that lose least can shape its N best list;
those are searched, and their lists merged.

Models built by merging pairs carry the order of merges instead of
probabilities. Pieces are scored by Zipf's law on that order; characters outside
the vocabulary become byte pieces, which rank last.

Defined results: a null or empty text has no pieces, score 0 and one
segmentation; every row is encoded, repeated or without an id; an empty table
gives an empty result. Decoding returns every text exactly.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables

BEST = 4
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 10_000
SPACE = "▁"
_WORD = re.compile(r"\n| +[^ \n]*|[^ \n]+")

#: A segmentation: its score and its piece ids.
Path = tuple[float, tuple[int, ...]]

_CODE_BITS = 21
_NO_CHAR = (1 << _CODE_BITS) - 1


class PieceModel:
    """The pieces of a SentencePiece model file and the search over them."""

    def __init__(self, path: str, best: int = BEST):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.best = best
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self._spelled = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in self.bytes.items():
            self._spelled[i] = bytes([byte])
        normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scale = math.log(sum(1 / rank for rank in range(1, len(normal) + 1)))
        self.scores = {pieces[i].replace(SPACE, " "): (-math.log(rank) - scale, (i,)) for rank, i in enumerate(normal, 1)}
        self._byte_score = -math.log(len(normal) + 256) - scale
        self._longest = max(map(len, self.scores))
        self._known: dict[str, tuple[bytes, float, float]] = {}
        self._older: dict[str, tuple[bytes, float, float]] = {}
        self._others = functools.lru_cache(CACHED_WORDS)(self._search_others)
        self._build_tree()

    def _build_tree(self) -> None:
        """The pieces as a prefix tree in arrays: a node and a character give the next node."""
        children: dict[int, int] = {}
        ends = {}
        for piece, (score, (i,)) in self.scores.items():
            node = 0
            for char in piece:
                node = children.setdefault(node << _CODE_BITS | ord(char), len(children) + 1)
            ends[node] = i, score
        self._branches = np.array(sorted(children), np.int64)
        self._next = np.array([children[k] for k in self._branches.tolist()], np.int64)
        self._piece = np.full(len(children) + 1, -1, np.int64)
        self._piece[list(ends)] = [i for i, _ in ends.values()]
        self._score = np.zeros(len(self._spelled))
        for i, score in ends.values():
            self._score[i] = score

    def lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, float, tuple[int, ...]]]]]:
        """The best score of every prefix, and for every end position the pieces that end there: start, score, ids."""
        ends: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
        ahead = [0.0] + [-math.inf] * len(word)
        for start, char in enumerate(word):
            found = [(end, self.scores.get(word[start:end])) for end in range(start + 1, min(len(word), start + self._longest) + 1)]
            if char not in self.scores:
                data = char.encode()
                found.append((start + 1, (self._byte_score * len(data), tuple([self.bytes[b] for b in data]))))
            for end, piece in found:
                if piece is not None:
                    ends[end].append((start, *piece))
                    ahead[end] = max(ahead[end], ahead[start] + piece[0])
        return ahead, ends

    def search(self, word: str, count: int) -> list[Path]:
        """The ``count`` best segmentations of one word, best first."""
        ahead, edges = self.lattice(word)
        # entries: minus the best total that can still be reached, a serial number, position, score and pieces behind it
        queue, found, serial = [(-ahead[-1], 0, len(word), 0.0, None)], [], 0
        while queue and len(found) < count:
            total, _, at, behind, chain = heapq.heappop(queue)
            if at == 0:
                ids: list[int] = []
                while chain is not None:
                    piece, chain = chain
                    ids += piece
                found.append((-total, tuple(ids)))
                continue
            for start, score, piece in edges[at]:
                serial += 1
                heapq.heappush(queue, (-(ahead[start] + score + behind), serial, start, score + behind, (piece, chain)))
        return found

    def _edges(self, flat: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that matches in ``flat``: start, end, piece and score; a character without a piece is ``-1 - code``."""
        start, at, node, found, alone = slots, slots, np.zeros(len(slots), np.int64), [], None
        while len(start):
            key = node << _CODE_BITS | flat[at]
            place = np.minimum(np.searchsorted(self._branches, key), len(self._branches) - 1)
            hit = self._branches[place] == key
            start, at, node = start[hit], at[hit] + 1, self._next[place[hit]]
            piece = self._piece[node]
            whole = piece >= 0
            found.append((start[whole], at[whole], piece[whole], self._score[piece[whole]]))
            if alone is None:
                covered = np.zeros(len(flat), bool)
                covered[start[whole]] = True
                alone = slots[~covered[slots]]
                code = flat[alone]
                size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                found.append((alone, alone + 1, -1 - code, self._byte_score * size))
        return tuple(np.concatenate(part) for part in zip(*found))

    def best_of_each(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """For every word the best segmentation's ids (little-endian, 32 bits), its score, and what the second best loses.

        All words are solved at once, position by position. The second best
        path is the best one through any piece outside the best path, which
        the scores from both ends give.
        """
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths + 1) - lengths - 1
        owner = np.repeat(np.arange(len(words)), lengths + 1)
        flat = np.full(len(owner), _NO_CHAR, np.int64)
        slots = np.delete(np.arange(len(owner)), first + lengths)
        flat[slots] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        start, end, piece, score = self._edges(flat, slots)

        def swept(source: np.ndarray, target: np.ndarray, step: np.ndarray, origin: np.ndarray) -> np.ndarray:
            """The best score from ``origin`` to every position; ``step`` orders the pieces by their distance from it."""
            best = np.full(len(owner), -np.inf)
            best[origin] = 0.0
            order = np.lexsort((target, step))
            source, target, gain, step = source[order], target[order], score[order], step[order]
            heads = np.flatnonzero(np.diff(target, prepend=-1))
            levels = np.flatnonzero(np.diff(step[heads], prepend=-1)).tolist() + [len(heads)]
            bounds = heads.tolist() + [len(target)]
            for low, high in zip(levels, levels[1:]):
                a, b = bounds[low], bounds[high]
                best[target[heads[low:high]]] = np.maximum.reduceat(best[source[a:b]] + gain[a:b], heads[low:high] - a)
            return best

        last = first + lengths
        ahead = swept(start, end, end - first[owner[end]], first)
        behind = swept(end, start, last[owner[start]] - start, last)

        reached = np.flatnonzero(ahead[start] + score == ahead[end])[::-1]
        back = np.zeros(len(owner), np.int64)
        back[end[reached]] = reached
        taken, at = [], last
        while len(at):
            edge = back[at]
            taken.append(edge)
            at = start[edge]
            at = at[at > first[owner[at]]]
        path = np.concatenate(taken)
        path = path[np.argsort(start[path])]

        through = ahead[start] + score + behind[end]
        through[path] = -np.inf
        second = np.full(len(words), -np.inf)
        np.maximum.at(second, owner[start], through)
        ids, cuts = piece[path], np.searchsorted(owner[start[path]], np.arange(len(words) + 1)).tolist()
        data = ids.astype("<u4").tobytes()
        found = [data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
        for i in set(owner[start[path[ids < 0]]].tolist()):
            spelled = [[p] if p >= 0 else [self.bytes[b] for b in chr(-1 - p).encode()] for p in ids[cuts[i] : cuts[i + 1]].tolist()]
            found[i] = np.array([p for part in spelled for p in part], "<u4").tobytes()
        return list(zip(found, ahead[last].tolist(), np.maximum(ahead[last] - second, 0.0).tolist()))

    def split(self, texts: list[str]) -> list[tuple[list[str], list[tuple[bytes, float, float]]]]:
        """The words of each text and what ``best_of_each`` says of them; words met before are looked up."""
        words = [_WORD.findall(t) for t in texts]
        distinct = list(dict.fromkeys(itertools.chain.from_iterable(words)))
        entries = dict(zip(distinct, map(self._known.get, distinct)))
        missing = [w for w, entry in entries.items() if entry is None]
        fresh = {w: self._older[w] for w in missing if w in self._older}
        unseen = [w for w in missing if w not in fresh]
        for i in range(0, len(unseen), WORDS_AT_ONCE):
            part = unseen[i : i + WORDS_AT_ONCE]
            fresh.update(zip(part, self.best_of_each(part)))
        if len(self._known) > CACHED_WORDS:
            self._older, self._known = self._known, {}
        self._known.update((w, entry) for w, entry in fresh.items() if len(w) <= 64)
        entries.update(fresh)
        return [(found, list(map(entries.__getitem__, found))) for found in words]

    def _search_others(self, word: str, ids: bytes) -> list[tuple[float, bytes]]:
        """The best segmentations but the one with these ``ids``: what each loses, and its ids."""
        found = [(score, np.array(path, "<u4").tobytes()) for score, path in self.search(word, self.best)]
        return [(found[0][0] - score, path) for score, path in found if path != ids][: self.best - 1]

    def n_best(self, words: list[str], entries: list[tuple[bytes, float, float]]) -> list[tuple[float, dict[int, bytes]]]:
        """The best segmentations of a text, best first: the score, and the ids of the words that depart from their own best."""
        # a result that departs from the best in a word outside the few with the
        # smallest loss is beaten by as many results that depart in one of those
        losses = np.array([loss for _, _, loss in entries])
        open_words = np.argsort(losses, kind="stable") if len(losses) < self.best else np.argpartition(losses, self.best - 1)
        choices: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for i in open_words[: self.best - 1].tolist():
            if losses[i] < math.inf:
                others = self._others(words[i], entries[i][0])
                choices += [(lost + more, {**taken, i: ids}) for lost, taken in choices for more, ids in others]
                choices = heapq.nsmallest(self.best, choices, key=lambda c: c[0])
        total = math.fsum([score for _, score, _ in entries])
        return [(total - lost, taken) for lost, taken in choices]

    def segmentations(self, text: str, found: tuple[list[str], list[tuple[bytes, float, float]]]) -> tuple[list[tuple[float, bytes]], bool]:
        """The best segmentations of a text that ``split`` has cut, as score and ids, best first; whether all decode to the text."""
        words, entries = found
        own = [ids for ids, _, _ in entries]
        exact, results = self._spells(b"".join(own)) == text.encode(), []
        for score, taken in self.n_best(words, entries):
            whole = own.copy()
            for i, ids in taken.items():
                whole[i] = ids
                exact = exact and self._spells(ids) == self._spells(own[i])
            results.append((score, b"".join(whole)))
        return results, exact

    def _spells(self, ids: bytes) -> bytes:
        return b"".join(map(self._spelled.__getitem__, memoryview(ids).cast("I")))

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell."""
        return b"".join(map(self._spelled.__getitem__, ids)).decode()


@functools.lru_cache(maxsize=1)
def piece_model(path: str, best: int = BEST) -> PieceModel:
    """One model for each worker process, so that its tasks share the words they have searched."""
    return PieceModel(path, best)


def encode(docs: DataFrame, model_path: str, best: int = BEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, segmentations, exact``: the N best segmentations, best first, and whether each of them decodes to the text.

    A segmentation has its ``score``, its ``piece_ids`` and ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path, best)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                found, exact = zip(*map(model.segmentations, texts, model.split(texts)))
                scores, ids = zip(*itertools.chain.from_iterable(found))
                pieces = pa.ListArray.from_arrays(_offsets([len(i) // 4 for i in ids]), np.frombuffer(b"".join(ids), "<i4"))
                each = pa.StructArray.from_arrays([pa.array(scores), pieces, pa.array(map(zlib.crc32, ids), pa.int64())], ["score", "piece_ids", "ids_crc32"])
                lists = pa.ListArray.from_arrays(_offsets([len(f) for f in found]), each)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(exact)], names=["doc_id", "segmentations", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(segment, f"doc_id {kind}, segmentations array<struct<score: double, piece_ids: array<int>, ids_crc32: long>>, exact boolean")


def _offsets(sizes: list[int]) -> pa.Array:
    """Where lists of these sizes begin and end when they stand one behind the other."""
    return pa.array(np.cumsum([0, *sizes]), pa.int32())


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The N best segmentations of every document, best first: number of pieces, checksum of their ids, and score of each."""
    found = encode(tables.read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sizes = F.transform("segmentations", lambda s: F.size(s["piece_ids"]).cast("long"))
    return found.select("doc_id", sizes.alias("n_pieces"), F.col("segmentations.ids_crc32").alias("ids_crc32"), F.col("segmentations.score").alias("scores"), "exact")
