"""Token files read back and compared with the tokenizer's own output; all texts are made up for the tests."""

import json
import os

import numpy as np
import pytest

from tickbars.llm.token_files import load_tokenizer, map_file, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, start string, ids string"
TEXTS = ["Hello, World...  it's <|endoftext|> fine", None, "", " \n\t ", "ΑΣ İstanbul naïve Çédille 漢字🙂 a\x1cb a b́",
         "same text", "same text", "12 fo-o_bar! 'tis don't?!", "w" * 5000, "long Words, " * 40_000]


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, tokenizer):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    rows = [(i * 7 - 10, t, "x", "y") for i, t in enumerate(TEXTS)] + [(4, "again", "", ""), (None, "no id", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    folder = (tmp_path / "tokens").as_uri()
    write_token_files(docs, load_tokenizer(path), folder)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)

    library, at = Tokenizer.from_file(path), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    for row, (_, text, _, _) in zip(found, rows):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (at, len(ids))
        at += len(ids)


def test_shards_follow_each_other_in_mapped_files(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    docs = spark.range(1000).selectExpr("id as doc_id", "concat('word ', id) as text")
    write_token_files(docs, load_tokenizer(), folder)
    listed = json.loads((tmp_path / "tokens" / "shards.json").read_text())
    at, last = 0, -1
    for name, start in listed["shards"]:
        ids, doc_ids = map_file(folder, f"{name}.ids", listed["kind"]), map_file(folder, f"{name}.docs", "<i8")
        offsets = map_file(folder, f"{name}.offsets", "<u8")
        assert isinstance(ids, np.memmap) and start == at and doc_ids[0] == last + 1 and offsets[-1] == len(ids)
        assert (ids[offsets[1:] - 1] == 2).all()
        at, last = at + len(ids), doc_ids[-1]
    assert last == 999


def test_an_empty_table_gives_no_shards(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([], SCHEMA), load_tokenizer(), folder)
    assert read_token_files(spark, folder).collect() == []
