"""Repeated passages in any place of a text, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and the smallest hash of each window ends a chunk. So a
passage falls into the same chunks wherever it stands and whatever is inserted before it. Chunks
with equal digests make up the passages; bytes around the first copy show how far each one reaches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.hashing import mix, segment_hashes
from tickbars.llm.tables import bound_batches, written

# A chunk may end after any byte whose hash, over the last ``CONTEXT`` bytes, is the least of a window.
CONTEXT, WINDOW = 32, 96
# Every passage of so many bytes holds a whole chunk.
SURE_BYTES = CONTEXT - 1 + 2 * WINDOW
# A passage reaches beyond its last whole chunk by less than this.
MARGIN = CONTEXT + WINDOW
# Repeated passages with fewer words stay.
MIN_WORDS = 12
# Characters of scripts without spaces between words; two count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte: the sum of the gear values of the last 32 bytes, the
    value ``k`` bytes back shifted by ``k`` bits. Sums over 2, 4, ... 32 bytes build it up."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        h[span:] = h[span:] + (h[:-span] << np.uint32(span))
    return h


def _over_windows(pick: np.ufunc, x: np.ndarray) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``WINDOW`` values in a row."""
    span = 1
    while span * 2 <= WINDOW:
        x, span = pick(x[:-span], x[span:]), span * 2
    rest = WINDOW - span
    return pick(x[:-rest], x[rest:]) if rest else x


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text start.

    A text that stutters has equal hashes in a row; only the first three of them end chunks.
    """
    # The low bits of a gear hash see few bytes, so they are mixed with the high ones.
    h = gear_hashes(data)[CONTEXT - 1:]
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x7FEB352D)
    h ^= h >> np.uint32(15)
    if len(h) < WINDOW:
        return np.zeros(min(1, len(data)), np.int64)
    edge = np.zeros(WINDOW - 1, np.uint32)
    least = np.concatenate((edge, _over_windows(np.minimum, h), edge))
    at = np.flatnonzero(_over_windows(np.maximum, least) == h)
    same = h[at][1:] == h[at][:-1]
    at = np.delete(at, np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) + 3) + CONTEXT
    return np.concatenate(([0], at[at < len(data)]))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            texts = [_bytes(text) for text in part["text"]]
            starts = [chunk_starts(data) for data in texts]
            yield pd.DataFrame({
                "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(s) for s in starts]),
                "begin": np.concatenate(starts).astype(np.int32),
                "end": np.concatenate([np.append(s[1:], len(d)) if len(s) else s for s, d in zip(starts, texts)]).astype(np.int32),
                "digest": np.concatenate([segment_hashes(d, s) for s, d in zip(starts, texts)]).view(np.int64)})


def count_words(data: bytes) -> int:
    """Words between blanks, or pairs of characters in scripts that write no blanks, if more."""
    words = len(data.split())
    return words if data.isascii() else max(words, len(_UNSPACED.findall(data.decode("utf-8", "ignore"))) // 2)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start."""
    size, done, step = min(len(a), len(b)), 0, 256
    while done < size:
        differs = np.flatnonzero(a[done:min(size, done + step)] != b[done:min(size, done + step)])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, step * 4
    return size


def _may_cut(data: np.ndarray, at: int) -> bool:
    """Whether no word or character is cut in two before the byte ``at``."""
    return (at in (0, len(data)) or data[at - 1] <= 32 or data[at] <= 32 or data[at] >= 0xE0)


def _margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes before (``ahead`` false) or after each asked place of a text."""
    for batch in batches:
        found = []
        for source, asked, text in batch[["source", "asked", "text"]].itertuples(index=False):
            data = _bytes(text).tobytes()
            for place, ahead in ((a["place"], a["ahead"]) for a in asked):
                margin = data[place:place + MARGIN] if ahead else data[max(0, place - MARGIN):place]
                found.append((source, place, ahead, margin))
        yield pd.DataFrame(found, columns=["source", "place", "ahead", "margin"])


def _whole_passages(doc_id: int, data: np.ndarray, runs: list, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Begin, end and source of the passages that runs of equal chunks belong to."""
    edges = {}
    for r in runs:
        edges.setdefault((r["begin"], r["end"], r["source"], r["source_begin"]), {})[r["ahead"]] = r["margin"]
    for (begin, end, source, source_begin), margin in edges.items():
        shift = begin - source_begin
        if source == doc_id:
            before, after = data[:source_begin], data[end - shift:]
        else:
            before, after = (np.frombuffer(margin.get(ahead) or b"", np.uint8) for ahead in (False, True))
        begin -= _agreeing(data[:begin][::-1], before[::-1])
        end += _agreeing(data[end:], after)
        if source == doc_id and end - begin > shift:
            # The text repeats itself without a break: its first words stay.
            head = re.match(rb"\s*(?:\S+\s+){%d}" % min_words, data[begin - shift:end].tobytes())
            begin = max(begin, begin - shift + (head.end() if head else 6 * min_words))
        while begin < end and not _may_cut(data, begin):
            begin += 1
        while begin < end and not _may_cut(data, end):
            end -= 1
        while 0 < begin < end and data[begin] <= 32:
            begin += 1
        if count_words(data[begin:end].tobytes()) >= min_words:
            yield begin, end, source


def _cut(min_words: int):
    """Remove the repeated passages of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts, sources = [], [], []
            for doc_id, text, runs in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                passages = [] if runs is None else sorted(_whole_passages(doc_id, _bytes(text), runs, min_words))
                if not passages:
                    texts.append(text), counts.append(0), sources.append([])
                    continue
                data, kept, removed, last = _bytes(text).tobytes(), [], 0, 0
                for begin, end, _ in passages:
                    if end > last:
                        begin = max(begin, last)
                        kept.append(data[last:begin])
                        removed, last = removed + count_words(data[begin:end]), end
                texts.append(b"".join([*kept, data[last:]]).decode("utf-8"))
                counts.append(removed)
                sources.append(sorted({source for _, _, source in passages}))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "removed_words": counts, "first_seen_in": sources})

    return run


def repeated_runs(chunks: DataFrame) -> DataFrame:
    """``doc_id, begin, end, source, source_begin``: unbroken runs of chunks that an earlier place holds.

    Each chunk is matched with its first appearance, by ``doc_id`` and place.
    """
    first = (chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", F.col("first.doc_id").alias("source"), F.col("first.begin").alias("source_begin")))
    later = (chunks.join(first, "digest").where("doc_id != source OR begin != source_begin")
             .select("doc_id", "begin", "end", "source", "source_begin"))
    text = Window.partitionBy("doc_id").orderBy("begin")
    shift = F.col("begin") - F.col("source_begin")
    goes_on = ((F.lag("end").over(text) == F.col("begin")) & (F.lag("source").over(text) == F.col("source"))
               & (F.lag(shift).over(text) == shift))
    return (later.withColumn("breaks", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("breaks").over(text))
            .groupBy("doc_id", "run", "source")
            .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("source_begin").alias("source_begin"))
            .select("doc_id", "begin", "end", "source", "source_begin"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, removed_words, first_seen_in`` for every row of ``docs`` (``doc_id, text``).

    The first appearance of each passage, by ``doc_id`` and place, stays. A later one goes if
    it equals one unbroken stretch of an earlier text and holds at least ``min_words`` words; in
    scripts without spaces two characters count as a word. ``first_seen_in`` lists the documents
    with the first appearances.

    Every repeat of ``SURE_BYTES`` bytes holds a chunk that gives it away; shorter ones are found if
    they hold one. Repeats go to their first and last whole word. Null and empty texts come back as
    they are. Rows must not repeat a ``doc_id``. Other columns are left out; an empty table gives no rows.

    Texts are not compared with each other: the source of a passage only sends the bytes next to
    its chunks.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = written(docs.mapInPandas(_chunked, "doc_id long, begin int, end int, digest long"), "chunks")
    runs = written(repeated_runs(chunks), "runs")
    length = F.col("end") - F.col("begin")
    edges = runs.select("*", F.explode(F.array(
        F.struct(F.col("source_begin").alias("place"), F.lit(False).alias("ahead")),
        F.struct((F.col("source_begin") + length).alias("place"), F.lit(True).alias("ahead")))).alias("edge")).select("*", "edge.*").drop("edge")
    asked = edges.where("source != doc_id").groupBy("source").agg(F.collect_set(F.struct("place", "ahead")).alias("asked"))
    margins = (docs.withColumnRenamed("doc_id", "source").join(asked, "source")
               .mapInPandas(_margins, "source long, place int, ahead boolean, margin binary"))
    passages = edges.join(margins, ["source", "place", "ahead"], "left").groupBy("doc_id").agg(F.collect_list(
        F.struct("begin", "end", "source", "source_begin", "ahead", "margin")).alias("runs"))
    return docs.join(passages, "doc_id", "left").mapInPandas(
        _cut(min_words), "doc_id long, text string, removed_words long, first_seen_in array<long>")
