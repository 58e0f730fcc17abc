"""SentencePiece encoding and decoding of many texts at once, by a batched Viterbi search.

Words of equal length advance together, one character at a time. The hash of every substring
is looked up among the sorted hashes of the vocabulary, and the best way to end at each
character is kept as a back pointer.

For a unigram model the best way has the largest sum of scores. A byte-pair model merges pieces
in order of rank instead. Its result is the one way in which no two neighbours would have
merged across their border, so there only such neighbours may follow each other. Either way
the ids equal those of the model's own library.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.hashing import mix
from tickbars.llm.tables import bound_batches

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words whose pieces a worker remembers.
REMEMBERED = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = 1 << 21
# The leading bits of a key lead to its place among the sorted keys; most substrings find none.
_SLOT_BITS = 20
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)
# What a substring is that is no piece: the beginning of one, or not even that.
_BEGINNING, _NO_PIECE = -1, -2


class PieceTable:
    """The vocabulary of a SentencePiece model, ready for batched search.

    Pieces may hold the space sign only at their start, as models trained on split words do.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = model
        library = self.library
        ids = range(library.get_piece_size())
        self.text = [library.id_to_piece(i) for i in ids]
        self.unknown = library.unk_id()
        self.scores = np.array([library.get_score(i) for i in ids], np.float64)
        self.bytes = {int(self.text[i][1:-1], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i)
                                        or library.is_unused(i))]
        if any(SPACE in self.text[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model has pieces that span several words")
        self.longest = max(len(self.text[i]) for i in plain)
        self.by_rank = bool(np.all(self.scores[plain] == np.round(self.scores[plain])))
        if self.by_rank:
            plain = self._derive(plain)
        self.hash = np.zeros(len(self.text) + 1, np.uint64)
        self.size = np.zeros(len(self.text) + 1, np.int64)
        for i in plain:
            self.size[i] = len(self.text[i])
        found: dict[int, int] = {}
        for i in plain:
            h = 0
            for c in self.text[i]:
                h = (h * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
                found.setdefault(h, _BEGINNING)
            self.hash[i], found[h] = h, i
        hashes = np.array(list(found), np.uint64)
        order = np.argsort(hashes * _BASE)
        self.keys = np.append((hashes * _BASE)[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.ids = np.append(np.array(list(found.values()))[order], _NO_PIECE)
        slots, first, shared = np.unique(self.keys[:-1] >> _SLOT_SHIFT, return_index=True, return_counts=True)
        self.first = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.first[slots.astype(np.int64)] = first
        self.most_in_slot = int(shared.max())

    @property
    def library(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def encoder(self) -> Encoder:
        """An encoder that all tasks of one Python worker share, with the words it remembers."""
        return Encoder(self)

    def _derive(self, plain: list[int]) -> list[int]:
        """For every piece the two pieces that merge into it last, and when.

        A merge waits for its parts, so its time is the largest rank below it. Pieces that
        merging never reaches are left out.
        """
        known = {self.text[i]: i for i in plain}
        count = len(self.text) + 1
        self.rank = np.append(-self.scores, np.inf)
        self.left, self.right = np.full(count, -1), np.full(count, -1)
        self.time = np.full(count, -np.inf)
        reached = []
        for i in sorted(plain, key=lambda i: len(self.text[i])):
            parts = list(self.text[i])
            while len(parts) > 1:
                ranks = [self.rank[known[a + b]] if a + b in known else np.inf for a, b in zip(parts, parts[1:])]
                best = int(np.argmin(ranks))
                if ranks[best] == np.inf:
                    break
                if len(parts) == 2:
                    self.left[i], self.right[i] = known.get(parts[0], count - 1), known.get(parts[1], count - 1)
                    self.time[i] = max(self.rank[i], self.time[self.left[i]], self.time[self.right[i]])
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 1:
                reached.append(i)
        return reached

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these substring hashes, ``_BEGINNING`` or ``_NO_PIECE``."""
        keys = hashes * _BASE
        at = self.first[(keys >> _SLOT_SHIFT).astype(np.int64)]
        rows = np.flatnonzero(at >= 0)
        keys, at = keys[rows], at[rows]
        for _ in range(self.most_in_slot - 1):
            at += self.keys[at] < keys
        out = np.full(len(hashes), _NO_PIECE)
        out[rows] = np.where(self.keys[at] == keys, self.ids[at], _NO_PIECE)
        return out

    @cached_property
    def _powers(self) -> np.ndarray:
        powers = np.full(self.longest + 1, _BASE, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    @cached_property
    def _seen_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_PAIRS, -1, np.int64), np.zeros(_PAIRS, bool)

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether a byte-pair model leaves these neighbours apart; answers are remembered."""
        codes, answers = self._seen_pairs
        pair = first * len(self.hash) + second
        slot = (mix(pair.astype(np.uint64)) & np.uint64(_PAIRS - 1)).astype(np.int64)
        new = np.flatnonzero(codes[slot] != pair)
        out = answers[slot]
        if len(new):
            wanted, back = np.unique(pair[new], return_inverse=True)
            fresh = self._stay_apart(wanted // len(self.hash), wanted % len(self.hash))
            out[new] = fresh[back]
            codes[slot[new]], answers[slot[new]] = pair[new], fresh[back]
        return out

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges inside both neighbours, latest first, and look at the two parts that
        touch each time: they must not have merged before the next merge inside took one away."""
        apart = np.ones(len(a), bool)
        a_end, b_end = np.full(len(a), np.inf), np.full(len(a), np.inf)
        open_pairs = np.arange(len(a))
        while len(open_pairs):
            x, y = a[open_pairs], b[open_pairs]
            joint_size = self.size[x] + self.size[y]
            fits = (joint_size <= self.longest) & (self.size[x] > 0) & (self.size[y] > 0)
            joint = np.where(fits, self.find(self.hash[x] * self._powers[np.where(fits, self.size[y], 0)] + self.hash[y]), _NO_PIECE)
            rank = np.where(joint >= 0, self.rank[joint], np.inf)
            # Of equal merges the left one comes first.
            merged = (joint >= 0) & (rank < a_end[open_pairs]) & (rank <= b_end[open_pairs])
            apart[open_pairs[merged]] = False
            # Of merges at one time, the left one came first, so the right one is undone first.
            undo_left = self.time[x] > self.time[y]
            more = ~merged & (np.maximum(self.time[x], self.time[y]) > -np.inf)
            rows, x, y, undo_left = open_pairs[more], x[more], y[more], undo_left[more]
            a_end[rows] = np.where(undo_left, self.time[x], a_end[rows])
            b_end[rows] = np.where(undo_left, b_end[rows], self.time[y])
            a[rows] = np.where(undo_left, self.right[x], x)
            b[rows] = np.where(undo_left, y, self.left[y])
            open_pairs = rows
        return apart

    def split_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        out: list[np.ndarray] = [None] * len(words)
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            # Long words are rare; fewer of them advance together.
            for at in range(0, len(rows), step := max(1, 400_000 // int(length))):
                part = rows[at:at + step]
                for row, ids in zip(part, self._split_equal([words[r] for r in part], int(length))):
                    out[row] = ids
        return out

    def _split_equal(self, words: list[str], length: int) -> list[np.ndarray]:
        size, nothing = len(words), len(self.text)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(size, length)
        chars = chars.T.astype(np.uint64) + np.uint64(1)
        best = np.full((length + 1, size), -np.inf)
        best[0] = 0
        piece, start = np.full((length + 1, size), nothing), np.zeros((length + 1, size), np.int64)
        scores = np.append(self.scores, self.scores.min() - 10)
        for begin in range(length):
            # Substrings grow to the right for as long as a piece begins with them.
            rows = np.flatnonzero(best[begin] > -np.inf)
            hashes = np.zeros(len(rows), np.uint64)
            for end in range(begin + 1, min(length, begin + self.longest) + 1):
                hashes = hashes * _BASE + chars[end - 1][rows]
                found = self.find(hashes)
                hits = found >= 0
                if end == begin + 1:
                    # A character without a piece stands for itself.
                    ids, ends = np.where(hits, found, nothing), rows
                else:
                    ids, ends = found[hits], rows[hits]
                if self.by_rank and begin and len(ends):
                    apart = self.may_follow(piece[begin][ends], ids)
                    ids, ends = ids[apart], ends[apart]
                total = best[begin][ends] + scores[ids]
                better = total >= best[end][ends]
                ends = ends[better]
                best[end][ends], piece[end][ends], start[end][ends] = total[better], ids[better], begin
                alive = found > _NO_PIECE
                rows, hashes = rows[alive], hashes[alive]
                if not len(rows):
                    break
        # Walk back from the end of every word.
        ids, at, columns = [], np.full(size, length), np.arange(size)
        while at.any():
            ids.append(np.where(at > 0, piece[at, columns], -1))
            at = start[at, columns]
        table = np.array(ids[::-1], np.int32).T
        first = (table < 0).sum(axis=1).tolist()
        strange = (table == nothing).any(axis=1).tolist()
        return [self._spell(word, row[at:]) if odd else row[at:]
                for word, row, at, odd in zip(words, table, first, strange)]

    def _spell(self, word: str, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece by their bytes, or runs of them by the unknown id."""
        out, at = [], 0
        for i in ids.tolist():
            size = 1 if i == len(self.text) else int(self.size[i])
            if i != len(self.text):
                out.append(i)
            elif self.bytes:
                out.extend(self.bytes[b] for b in word[at:at + 1].encode("utf-8", "replace"))
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
            at += size
        return np.array(out, np.int32)

    @cached_property
    def _spelling(self) -> np.ndarray:
        spelling = np.array([t.replace(SPACE, " ").encode("utf-8", "replace") for t in self.text], object)
        for value, i in self.bytes.items():
            spelling[i] = bytes([value])
        return spelling

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding puts before it."""
        return b"".join(self._spelling[ids]).decode("utf-8", "replace").removeprefix(" ")


class Encoder:
    """Encodes batches of texts; remembers the pieces of words it has met."""

    def __init__(self, table: PieceTable):
        self.table, self.library = table, table.library
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = defaultdict(count().__next__)  # numbered as they come
        self.pieces: list[np.ndarray] = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > REMEMBERED:
            self._forget()
        number = self.words.__getitem__
        words = [list(map(number, WORD.findall(self.library.normalize(text)))) for text in texts]
        new = list(islice(self.words, len(self.pieces), None))
        if new:
            self.pieces.extend(self.table.split_words(new))
        pieces, none = self.pieces, np.zeros(0, np.int32)
        return [np.concatenate([pieces[w] for w in row]) if row else none for row in words]


def load_pieces(path: str | None = None) -> PieceTable:
    """Read a ``.model`` file on the driver; by default the one in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return PieceTable(file.read())


def encode_pieces(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, ids, n_ids, restored`` for every row of ``docs`` (``doc_id, text``).

    ``restored`` tells whether decoding the ids gives the text back. It does for models that
    do not normalise, except where a text holds the space sign itself. A null text has null ids
    and an empty one none; both count as restored. Other columns are left out.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(table)  # its size is the vocabulary's

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value.encoder
        for batch in batches:
            # The more words advance together, the less each one costs.
            ids = encoder.encode([t or "" for t in batch["text"]])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "ids": [i if t is not None else None for i, t in zip(ids, batch["text"])],
                "n_ids": [len(i) for i in ids],
                "restored": [shared.value.decode(i) == (t or "") for i, t in zip(ids, batch["text"])]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        encode, "doc_id long, ids array<int>, n_ids int, restored boolean")


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, text`` for rows of ``doc_id, ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    bound_batches(encoded.sparkSession)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [
                None if ids is None else shared.value.decode(np.asarray(ids, np.int64)) for ids in batch["ids"]]})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInPandas(decode, "doc_id long, text string")
