"""Near-duplicate documents by BagMinHash signatures, banding and exact verification.

Two documents are near duplicates when the weighted Jaccard similarity of their bags of
five-word shingles (sum of smaller counts over sum of larger counts) is at least 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.components import connected_classes
from tickbars.llm.hashing import digest, mix, normal_words, shingle_hashes
from tickbars.llm.tables import bound_batches, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 16 bands of 4 values: a pair at similarity 0.8 misses every band once in 5,000 times.
BANDS, ROWS = 16, 4
# Texts that one task compares with another block at once.
BLOCK = 256

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as doubles in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def bag_signatures(items: np.ndarray, counts: np.ndarray, bag: np.ndarray, bags: int,
                   size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` hashes per bag.

    ``items`` holds hashed items, ``counts`` their whole counts and ``bag`` the number of the
    bag, from 0, that each belongs to. Every bag holds an item.

    Every item owns one Poisson process for each weight level 1, 2, 3, ..., and a bag sees
    the levels up to the item's count. The levels 2^j to 2^(j+1)-1 share one process of
    summed rate; its points are dealt to levels and signature places by hash, and points on
    levels above the count are dropped. The earliest point of each place is its value, so
    two bags agree in a place with a probability equal to their weighted Jaccard similarity.

    Points are only made up to a time by which every place of a bag is likely filled; where
    one is not, the bag's limit doubles. The result does not depend on the limit.
    """
    counts = counts.astype(np.int64)
    limit = (np.log(size) + 3) / np.bincount(bag, counts, bags)
    best, value = np.full(bags * size, np.inf), np.zeros(bags * size, np.uint64)
    level = 0
    processes = []
    while (1 << level) <= counts.max(initial=0):
        held = np.flatnonzero(counts >= 1 << level)
        processes.append((held, np.full(len(held), level)))
        level += 1
    index, block = (np.concatenate(x) for x in zip(*processes))
    while len(index):
        owner, span = bag[index], (1 << block) - 1
        top, rate, bound = counts[index] - span - 1, size * np.exp2(block), limit[owner]
        state = mix(items[index] + mix(block.astype(np.uint64) + np.uint64(1)))
        time = np.zeros(len(index))
        places, points, times = [], [], []
        while len(time):
            # Every process advances by one point, until it passes its bag's limit.
            state = state + _STEP
            draw = mix(state)
            time = time - np.log(_uniform(draw)) / rate
            live = time < bound
            state, time, rate, bound, owner, span, top, draw = (
                x[live] for x in (state, time, rate, bound, owner, span, top, draw))
            point = mix(draw ^ _STEP)
            seen = ((point >> np.uint64(32)).astype(np.int64) & span) <= top
            place = (((point & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
            places.append((owner * size + place)[seen])
            points.append(point[seen])
            times.append(time[seen])
        place, point, at = (np.concatenate(x) for x in (places, points, times))
        np.minimum.at(best, place, at)
        won = at == best[place]
        value[place[won]] = point[won]
        unfilled = np.isinf(best.reshape(bags, size)).any(axis=1)
        limit[unfilled] *= 2
        again = unfilled[bag[index]]
        index, block = index[again], block[again]
    return value.reshape(bags, size)


def shingle_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, sorted, and their counts."""
    return np.unique(shingle_hashes(normal_words(text), SHINGLE_WORDS), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags from :func:`shingle_bag`; 0 for two empty bags."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def _band_hashes(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of ``BANDS`` hashes for each bag."""
    sizes = [len(items) for items, _ in bags]
    values = bag_signatures(np.concatenate([items for items, _ in bags]), np.concatenate([n for _, n in bags]),
                            np.repeat(np.arange(len(bags)), sizes), len(bags)).reshape(-1, BANDS, ROWS)
    place = _STEP * np.arange(1, ROWS + 1, dtype=np.uint64) | np.uint64(1)
    return mix((values * place).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document: the digest of its words, and one hash per band."""
    for batch in batches:
        for start in range(0, len(batch), 128):
            part = batch.iloc[start:start + 128]
            words = [normal_words(text) for text in part["text"]]
            # A text without words only equals itself; an empty one equals nothing.
            keys = [digest(w or b"\x00" + t.encode("utf-8", "replace")) if t else None
                    for w, t in zip(words, part["text"])]
            new = {key: w for key, w in zip(keys, words) if w}
            bands = {}
            if new:
                bags = [np.unique(shingle_hashes(w, SHINGLE_WORDS), return_counts=True) for w in new.values()]
                bands = dict(zip(new, _band_hashes(bags)))
            yield pd.DataFrame({"doc_id": part["doc_id"], "digest": keys, "bands": [bands.get(k) for k in keys]})


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similarity of each pair's texts. Rows arrive grouped by ``b``, so its bag is kept."""
    held, bag = None, None
    for batch in batches:
        found = []
        for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
            if b != held:
                held, bag = b, shingle_bag(text_b)
            found.append(similarity(shingle_bag(text_a), bag))
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": found})


def _bagged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's bag as a sorted set: the n-th repeat of a shingle is an item of its own."""
    for batch in batches:
        sets = []
        for text in batch["text"]:
            items, counts = shingle_bag(text)
            repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            sets.append(np.sort(mix(np.repeat(items, counts) + repeat.astype(np.uint64))).tobytes())
        yield pd.DataFrame({"rep": batch["doc_id"], "items": sets})


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 8192):
        part = shared[start:start + 8192]
        a, b = (np.array([np.isin(part, x, assume_unique=True) for x in side], np.float32)
                for side in (left, right))
        out += a @ b.T
    return out


def _block_links(min_similarity: float):
    """Links between two blocks of texts, as few as join their classes with each other and the hub's."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                sets = [[np.frombuffer(x["items"], np.uint64) for x in side] for side in (left, right)]
                ids = [[x["rep"] for x in side] for side in (left, right)]
                shared = _overlaps(*sets)
                total = np.array([len(x) for x in sets[0]])[:, None] + np.array([len(x) for x in sets[1]]) - shared
                # Texts that the hub already links are one class, here under the name None.
                root: dict[int | None, int | None] = {x["rep"]: None for side in (left, right) for x in side if x["linked"]}
                root[None] = None

                def find(x: int) -> int:
                    while root.setdefault(x, x) != x:
                        x = root[x] = root[root[x]]
                    return x

                found = []
                for i, j in np.argwhere(shared >= min_similarity * total):
                    a, b = find(ids[0][i]), find(ids[1][j])
                    if a != b:
                        root[a] = b
                        found.append((ids[0][i], ids[1][j]))
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _stray_links(placed: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links of texts that are not similar to their band's hub.

    ``placed`` has ``band, rep, far, linked``: the members of each band except its hub, with
    their distance to it and whether it is near enough for a link. Members are cut into blocks in order of that distance, and each block
    with strays is compared with the blocks whose distances come near enough.
    """
    reach = 1 - min_similarity
    order = Window.partitionBy("band").orderBy("far", "rep")
    open_bands = (placed.groupBy("band").agg(F.max("far").alias("most"), F.count(F.lit(1)).alias("n"))
                  .where((F.col("most") > reach) & (F.col("n") > 1)).select("band"))
    cut = written(placed.join(open_bands, "band", "left_semi").select(
        "band", "rep", "far", "linked", F.floor((F.row_number().over(order) - 1) / BLOCK).alias("block")), "blocks")
    bags = (texts.join(cut.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .mapInPandas(_bagged, "rep long, items binary"))
    blocks = written(
        cut.join(bags, "rep").groupBy("band", "block").agg(
            F.array_sort(F.collect_list(F.struct("rep", "linked", "items"))).alias("members"),
            F.min("far").alias("nearest"), F.max("far").alias("farthest")), "bagged-blocks")
    left, right = blocks.alias("l"), blocks.alias("r")
    pairs = (left.join(right, F.col("l.band") == F.col("r.band"))
             .where((F.col("l.farthest") > reach) & (F.col("r.block") <= F.col("l.block"))
                    & (F.col("l.nearest") - F.col("r.farthest") <= reach + 1e-9))
             .select(F.col("l.members").alias("left"), F.col("r.members").alias("right")))
    return pairs.mapInPandas(_block_links(min_similarity), "a long, b long")


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest ``doc_id`` among the documents that chains of near
    duplicates connect. Texts with equal words are one text from the start, so a group of
    copies costs no more than one document, however large it is.

    Candidates are texts that share a band. Each is compared with the band's most copied
    text, its hub. Texts that miss the hub are then compared with every other text of the
    band that can still be similar: one minus the similarity is a metric, so distances
    to the hub that differ by more than one minus the threshold rule a pair out. These
    comparisons run block by block and return only the links that join classes. No two
    similar texts that share a band end in different classes.

    Null and empty texts are alone in their class. Texts without words match exact copies
    only. Rows that repeat an id are texts of one document. Other columns are
    ignored; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(docs.mapInPandas(_signed, "doc_id long, digest binary, bands array<long>"), "signatures")
    texts = written(signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands")), "texts")
    members = texts.where("bands is not null").select("rep", "copies", F.explode("bands").alias("band"))
    hubs = (members.groupBy("band").agg(F.count(F.lit(1)).alias("n"),
                                        F.min(F.struct(-F.col("copies"), "rep")).alias("hub"))
            .where("n > 1").select("band", F.col("hub.rep").alias("hub")))
    members = written(members.join(hubs, "band").where("rep != hub").select("band", "rep", "hub"), "bands")
    wanted = members.select(F.explode(F.array("rep", "hub")).alias("doc_id")).distinct()
    involved = written(docs.join(wanted, "doc_id", "left_semi"), "candidates").dropDuplicates(["doc_id"])
    pairs = members.select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    to_hub = written(
        pairs.join(involved.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(involved.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInPandas(_measured, "a long, b long, similarity double"), "hub-links")
    placed = members.join(to_hub.select(F.col("a").alias("rep"), F.col("b").alias("hub"),
                                        (1 - F.col("similarity")).alias("far"),
                                        (F.col("similarity") >= min_similarity).alias("linked")), ["rep", "hub"])
    links = (to_hub.where(F.col("similarity") >= min_similarity).select("a", "b")
             .unionByName(_stray_links(placed.select("band", "rep", "far", "linked"), involved, min_similarity)))
    classes = connected_classes(links).withColumnRenamed("node", "rep")
    named = texts.select("digest", "rep").join(classes, "rep", "left").select(
        "digest", F.coalesce("class_id", "rep").alias("class_id"))
    return (signed.select("doc_id", "digest").join(named, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``."""
    kept = near_duplicate_classes(docs, min_similarity).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
