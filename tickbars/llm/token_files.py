"""Token ids in flat files that training programs map into memory, with 64-bit document offsets.

A folder holds shards of documents in ascending order of their ids. Each shard has three files:
``.ids``, the token ids of its documents in a row, as unsigned integers of 16 bits, or 32 if the
vocabulary needs them; ``.offsets``, where each document starts in it and where the last one
ends, as unsigned 64-bit integers; and ``.docs``, the documents' own ids, as signed 64-bit
integers. All are little-endian. ``shards.json`` lists the shards in order, and the number of
token ids before each; it is written last, so a folder without it is not finished.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.tables import bound_batches, written

# The token that ends each document.
END_ID = 2
# Characters encoded, and token ids read back, at once; a longer text is taken whole.
MOST_CHARS, MOST_IDS = 2_000_000, 2_000_000
# Words that a Python worker remembers the ids of.
MOST_WORDS = 500_000
# Stands for a missing document id in ``.docs``.
NO_ID = np.iinfo(np.int64).min


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word only once where its words stand alone.

    They do if white space only parts words. For other tokenizers, whole texts are encoded.
    Words of plain letters, with or without marks at their end, go straight to the model if the
    tokenizer only lowers their case and parts the marks from them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.alone = self._ids("a  b\n a") == self._ids("a") + self._ids("b") + self._ids("a")
        self.forms = {}
        self.plain = (self.alone and None not in (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer)
                      and self._ids("Abacus,.. Çédille") == self._letters("Abacus") + self._ids(",..") + self._letters("Çédille"))
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        if word.isascii():
            return [token.id for token in self.model.tokenize(word.lower())]
        normal = self.tokenizer.normalizer.normalize_str(word)
        if not normal.isalpha():  # a capital may turn into a letter and a mark
            return self._ids(word)
        return [token.id for token in self.model.tokenize("".join(map(self._form, normal)))]

    def _form(self, letter: str) -> str:
        """How the model writes a letter: byte-level models have a sign for each of its bytes."""
        if letter not in self.forms:
            self.forms[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        return self.forms[letter]

    def _forget(self) -> None:
        self.code, self.marks, self.ids = {}, {"": []}, np.zeros(0, np.uint32)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _word(self, word: str) -> list[int]:
        letters = word.rstrip(".,;:!?")
        if not (self.plain and letters.isalpha()):
            return self._ids(word)
        marks = word[len(letters):]
        if marks not in self.marks:
            self.marks[marks] = self._ids(marks)
        return self._letters(letters) + self.marks[marks]

    def _learn(self, words: list[str]) -> None:
        found = [self._word(w) for w in words]
        self.code.update(zip(words, range(len(self.code), len(self.code) + len(words))))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        self.size = np.append(self.size, np.array([len(f) for f in found], np.int64))
        self.start = np.cumsum(self.size) - self.size

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.alone:
            found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(i) for i in found], np.int64)
        if len(self.code) > MOST_WORDS:
            self._forget()
        if self.plain:  # capitals would only make more distinct words; other scripts are left to the library
            texts = [text.encode("utf-8", "replace").lower().decode("utf-8") for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = list(chain.from_iterable(split))
        self._learn([w for w in dict.fromkeys(words) if w not in self.code])
        codes = np.fromiter(map(self.code.__getitem__, words), np.int64, len(words))
        sizes = self.size[codes]
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(self.start[codes] - (ends - sizes), sizes)
        last = np.cumsum([len(s) for s in split]) - 1
        return self.ids[places], np.diff(ends[last], prepend=0)


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def load_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer; by default the word tokenizer in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _pieces(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``most``."""
    group = np.cumsum(sizes) // most
    edges = np.flatnonzero(np.diff(group, prepend=-1))
    yield from (slice(a, b) for a, b in zip(edges, np.append(edges[1:], len(sizes))))


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (``doc_id, text``) and write the files into ``folder``.

    ``folder`` is a path or URI that all executors reach; it must not hold token files yet.
    ``end_id`` is put after each document. Special tokens are not added. A null text has no
    ids but ``end_id``. Documents without an id come first, and rows that repeat an id follow
    each other. Other columns are left out. An empty table gives a folder without shards.

    A task that runs again writes its shard anew under another name. Only shards of finished
    tasks are listed, so lost executors leave stray files but no wrong ones.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    bound_batches(spark)
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)  # its size is the vocabulary's
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, name, counts, doc_ids = _encoder(shared.value), uuid.uuid4().hex, [], []
        files, path = FileSystem.from_uri(folder)
        with files.open_output_stream(f"{path}/{name}.ids", compression=None) as out:
            for batch in batches:
                texts = batch["text"].fillna("")
                for part in _pieces(texts.str.len().to_numpy(np.int64) + 1, MOST_CHARS):
                    ids, sizes = encoder.encode(texts.iloc[part].tolist())
                    out.write(np.insert(ids.astype(kind), np.cumsum(sizes), end_id).tobytes())
                    counts.append(sizes + 1)
                doc_ids.append(batch["doc_id"].to_numpy(np.int64))
        if doc_ids:
            offsets = np.append(0, np.cumsum(np.concatenate(counts)))
            for values, ending in ((offsets.astype("<u8"), "offsets"), (np.concatenate(doc_ids).astype("<i8"), "docs")):
                with files.open_output_stream(f"{path}/{name}.{ending}", compression=None) as out:
                    out.write(values.tobytes())
            yield pd.DataFrame({"first": doc_ids[0][:1], "name": name, "n_ids": offsets[-1:]})

    rows = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    # One small row per shard: the sums over earlier shards are taken on the driver.
    shards = written(rows.mapInPandas(write, "first long, name string, n_ids long"), "shards").orderBy("first").collect()
    starts = accumulate((s["n_ids"] for s in shards), initial=0)
    with files.open_output_stream(f"{path}/shards.json", compression=None) as out:
        out.write(json.dumps({"kind": kind, "shards": [[s["name"], n] for s, n in zip(shards, starts)]}).encode())


def map_file(folder: str, name: str, kind: str) -> np.ndarray:
    """A file of ``folder`` as an array: mapped into memory, or read where the store cannot map it."""
    files, path = FileSystem.from_uri(folder)
    if isinstance(files, LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with files.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``folder``.

    ``start`` counts the token ids of all documents before it. ``ids`` holds the document's
    own, its end id included, as bytes of unsigned 32-bit integers.
    """
    files, path = FileSystem.from_uri(folder)
    with files.open_input_file(f"{path}/shards.json") as file:
        listed = json.loads(file.read())
    shards, kind = listed["shards"], listed["kind"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in (shards[i] for i in batch["id"]):
                ids, doc_ids = map_file(folder, f"{name}.ids", kind), map_file(folder, f"{name}.docs", "<i8")
                offsets = map_file(folder, f"{name}.offsets", "<u8").astype(np.int64)
                for part in _pieces(np.diff(offsets), MOST_IDS):
                    edges = offsets[part.start:part.stop + 1]
                    yield pd.DataFrame({
                        "doc_id": pd.array(doc_ids[part], "Int64").copy(), "start": start + edges[:-1],
                        "n_tokens": np.diff(edges),
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(edges[:-1], edges[1:])]})

    found = spark.range(0, len(shards), 1, max(1, len(shards))).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids binary")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")))
