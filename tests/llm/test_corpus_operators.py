"""Corpus operators on small tables: brute force, exact round trips, odd rows and empty tables.

All texts, names, numbers and insults here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_lines, keep_one_of_each
from tests.conftest import data_dir
from tickbars.llm.chunk_dedup import drop_repeated_passages
from tickbars.llm.hashing import normal_words
from tickbars.llm.line_dedup import drop_repeated_lines
from tickbars.llm.mixing import mix_sources
from tickbars.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tickbars.llm.neighbours import nearest_vectors
from tickbars.llm.pieces import decode_pieces, encode_pieces, load_pieces
from tickbars.llm.pii import personal_data_report
from tickbars.llm.quality import score_quality, train_quality_model
from tickbars.llm.queries import mark_toxic, quality_job
from tickbars.llm.search import B, K1, SHARD, _index, search_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class_id string, digest string"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 6))) for _ in range(n)]


def documents(spark, texts):
    """A corpus with nulls and with extra columns named like the operators' own."""
    return spark.createDataFrame(
        [(i, t, None, f"s{i % 2}" if i % 5 else None, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "\n\n", "...", "word", "ümläut 漢字 🙂", "a\x00b", "same text", "same text", "w " * 30_000]


@pytest.mark.parametrize("operator", [
    personal_data_report, drop_repeated_passages, near_duplicate_classes, drop_near_duplicates, drop_repeated_lines,
    mix_sources, lambda d: encode_pieces(d, load_pieces()), lambda d: search_documents(d, d),
    lambda d: mark_toxic(d, d.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic"))),
    lambda d: score_quality(d, train_quality_model(d, d.select("doc_id", F.lit(1).alias("quality")))),
])
def test_odd_texts_and_empty_tables(spark, operator):
    docs = documents(spark, ODD)
    # Counting alone would let Spark drop the columns that the operator works out.
    assert len(operator(docs).collect()) > 0
    assert operator(docs.limit(0)).collect() == []


def test_personal_data_spans(spark):
    text = "🙂 mail bob@example.com, host 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111 or 4111 1111 1111 1112; +1 (202) 555-0142"
    row = personal_data_report(documents(spark, [text])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert f"email:{text.index('bob')}:{text.index(', host')}" in row.spans.split(",")


def test_account_numbers_end_by_country_and_context_reaches_over_other_spans(spark):
    texts = ["DE89370400440532013000 BIC COBADEFFXXX", "GB82 WEST 1234 5698 7654 32 AND MORE",
             "phone: 202-555-0142, 202-555-0143", "202-555-0142, 202-555-0143"]
    spans = {r.doc_id: r.spans for r in personal_data_report(documents(spark, texts)).collect()}
    assert spans == {0: "iban:0:22", 1: "iban:0:27", 2: "local_phone:7:19,local_phone:21:33", 3: ""}


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def test_base_kinds_equal_plain_patterns_on_a_corpus(spark):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(documents(spark, [
        "a@b.c_d@e.f x@y.z@q.r 1.2.3.4.5.6.7.8 1234.1.1.1 01.002.3.4 +1 (202) 555-0142- 4111-1111-1111-1111 4111  1111",
        "a.b.c@-x.-y. 0000 0000 0000 00 +12.34.56.78.90 ++1234567890 @a.b 4111111111111111 4111111111111111"])
        .select((F.col("doc_id") + 10**9).alias("doc_id"), "text"))
    found = {r.doc_id: r for r in personal_data_report(docs).collect()}
    for doc_id, text in docs.collect():
        spans = sorted((m.start(), k, m.end(), name) for k, (name, (pattern, good)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text or "") if good(m[0]))
        row, counts = found[doc_id], Counter(s[3] for s in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in kinds), text
        assert row.base_sha256 == hashlib.sha256(",".join(f"{s[3]}:{s[0]}:{s[2]}" for s in spans).encode()).hexdigest()


def test_a_repeated_passage_goes_wherever_it_stands(spark):
    passage = " ".join(words(1, 120))
    texts = [" ".join(words(2, 50)) + " " + passage, " ".join(words(3, 33)) + " " + passage + " " + " ".join(words(4, 20)),
             " ".join(words(5, 200))]
    rows = {r.doc_id: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert rows[1].removed_words > 80 and rows[1].first_seen_in == [0]
    assert rows[1].text.startswith(" ".join(words(3, 25)))


def test_passages_go_whole_and_only_if_one_text_holds_them(spark):
    r = random.Random(8)
    chinese = "".join(chr(r.randint(0x4E00, 0x9000)) for _ in range(120))
    short = [" ".join(words(20 + i, 7)) for i in range(60)]
    texts = ["\n".join([w, " ".join(words(90 + i, 9))]) for i, w in enumerate(short)] + [" ".join(short), chinese, "前文" + chinese]
    for i in range(40):
        passage = " ".join(words(200 + i, 51))
        texts += [f"begin{i} {passage} end{i}", f"other{i} {passage} tail{i}"]
    texts.append("ha " * 3000)
    rows = {r.doc_id: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert all(rows[i].text == texts[i] for i in range(62))
    assert rows[62].text == "前文" and rows[62].first_seen_in == [61]
    for i in range(40):
        assert rows[63 + 2 * i].text == texts[63 + 2 * i]
        assert rows[64 + 2 * i].text == f"other{i} tail{i}" and rows[64 + 2 * i].removed_words == 51
    assert rows[143].text == "ha " * 12


def test_no_passage_of_sixty_words_is_left_twice(spark):
    r = random.Random(11)
    passages = [" ".join(words(300 + i, r.randint(60, 200))) for i in range(8)]
    texts = [" ".join(x for j in range(4) for x in (" ".join(words(1000 + 4 * i + j, r.randint(5, 60))), r.choice(passages)))
             for i in range(40)]
    left = [r.text.split() for r in drop_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    runs = Counter(" ".join(w[i:i + 60]) for w in left for i in range(len(w) - 59))
    assert max(runs.values()) == 1
    # What stood in one text only is still there, and so is one copy of every passage.
    everything = " | ".join(" ".join(w) for w in left)
    assert all(p in everything for p in passages)
    assert all(" ".join(words(1000 + i, 5)[1:4]) in everything for i in range(160))


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for group in range(12):
        base = words(group, 150)
        for copy in range(4):
            changed = list(base)
            for place in random.Random(copy).sample(range(150), copy):
                changed[place] = f"new{copy}"
            texts.append(" ".join(changed))

    def bag(text):
        w = normal_words(text).split()
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))

    bags, parent = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(parent))


def test_repeated_runs_of_lines_go_and_single_lines_stay(spark):
    a, b, c, d = (" ".join(words(i, 6)) for i in range(4))
    texts = ["\n".join([a, b, c]), "\n".join([d, a, b, c, d]), "\n".join([d, a]), a]
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].removed_lines for i in range(4)] == [0, 3, 0, 0] or rows[2].text == ""
    assert rows[1].text == f"{d}\n{d}" and rows[3].text == a


def test_long_passages_of_one_or_two_lines_go(spark):
    a, b, c, d, e = (" ".join(words(i, 55)) for i in range(5))
    half, rest = " ".join(words(7, 15)), " ".join(words(8, 15))
    texts = ["\n".join([a, b, c, half, rest, "end"]), "\n".join([d, b, e]), "\n".join(["x", half, rest, "y"]), a, "漢字" * 40, "漢字" * 40]
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: f"{d}\n{e}", 2: "x\ny", 3: "", 4: texts[4], 5: ""}


def test_short_lines_that_many_texts_share_stay(spark):
    code = "int twice(int x) {{\n  if (x > {0}) {{\n    return 2 * x + {0};\n  }}\n}}"
    texts = [code.format(1), code.format(2), "Ready?\nYes.\nNo.", "Sure?\nYes.\nNo."]
    docs = documents(spark, texts).withColumn("removed", F.lit("other"))
    rows = drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.removed) for r in rows} == {i: (t, "other") for i, t in enumerate(texts)}


def test_equal_scores_go_to_the_smallest_ids(spark):
    docs = documents(spark, ["one two three"] * 1500 + ["four"])
    found = search_documents(docs.where("doc_id = 700"), docs.coalesce(1), 10).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"])] == list(range(10))


def test_many_short_texts_make_shards_of_bounded_size():
    batch = pd.DataFrame({"doc_id": range(2 * SHARD + 5), "text": "one two"})
    assert [int(shard["n"].iloc[0]) for shard in _index(iter([batch]))] == [SHARD, SHARD, 5]


def test_a_text_of_equal_lines_costs_no_more_than_its_lines(spark):
    texts = ["\n".join(["top", *["-"] * 20_000, "end"]), "\n".join(["-"] * 20_000), "\n".join(["a long line " * 20] * 9)]
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: "top\n-\n-\nend", 1: "", 2: "a long line " * 20}


def test_copies_of_many_lines_leave_one_document(spark):
    copied = "\n".join(" ".join(words(i, 30)) for i in range(4))
    docs = documents(spark, [copied, " ".join(words(9, 40)), copied, copied + "\n \n", None])
    for stage in (cut_repeated_lines, keep_one_of_each):
        docs = stage(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 4]


def test_classifiers_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality_job(spark, root).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    marked = mark_toxic(spark.read.parquet(f"{root}/documents.parquet"), labels.where(~held)).where(held)
    counts = Counter((r[0], r[1]) for r in marked.join(labels.withColumnRenamed("toxic", "label"), "doc_id")
                     .select("label", "toxic").collect())
    assert counts[1, True] > 0.9 * (counts[1, True] + counts[1, False])
    assert counts[0, True] < 0.02 * counts[0, False]


def test_without_labelled_documents_nothing_is_toxic(spark):
    docs = documents(spark, ["some text", "other text", None])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    for none in (labels.limit(0), labels.withColumn("doc_id", F.col("doc_id") + 100)):
        assert [r.toxic for r in mark_toxic(docs, none).collect()] == [False] * 3


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    texts = [" ".join(words(i, 60)).capitalize() + " Straße  naïve\tcode_x = 3.14;\n漢字🙂" for i in range(20)] + ["", "  two  "]
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = load_pieces()
    encoded = encode_pieces(documents(spark, texts), table)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].ids for i in range(len(texts))] == library.encode(texts)
    assert {r.doc_id: r.text for r in decode_pieces(encoded, table).collect()} == dict(enumerate(texts))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 24))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table.where("vec_id % 20 = 0"), table, 7).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 400, 20))
    for q, hits in found.items():
        score = np.einsum("ij,ij->i", np.broadcast_to(vectors[q], vectors.shape), vectors)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:7]
        assert [hits[k][0] for k in range(1, 8)] == best
        assert [hits[k][1] for k in range(1, 8)] == pytest.approx(score[best].tolist())


def test_search_equals_brute_force(spark):
    r = random.Random(4)
    vocabulary = words(9, 300)
    texts = [" ".join(r.choices(vocabulary[:r.choice([10, 300])], k=r.randint(1, 80))) for _ in range(700)] + [None, ""]
    docs = documents(spark, texts)
    bags = [Counter(normal_words(t).split()) for t in texts]
    mean, n = sum(b.total() for b in bags) / len(bags), len(bags)
    often = Counter(w for b in bags for w in b)
    found = {}
    for row in search_documents(docs.where("doc_id % 50 = 0"), docs, 10).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.doc_id, row.score)
    for q in range(0, 700, 50):
        scores = [sum(math.log(1 + (n - often[w] + 0.5) / (often[w] + 0.5)) * b[w] * (K1 + 1)
                      / (b[w] + K1 * (1 - B + B * b.total() / mean)) for w in bags[q] if w in b) for b in bags]
        best = sorted((-round(s, 9), i) for i, s in enumerate(scores) if s > 0)[:10]
        assert [found[q][k][1] for k in sorted(found[q])] == pytest.approx([-s for s, _ in best])
        assert {found[q][k][0] for k in found[q]} == {i for _, i in best}


def test_mixing_reaches_the_target_weights_and_repeats_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "rare").otherwise("often").alias("source"))
    weights = spark.createDataFrame([("rare", 1.0), ("often", 1.0)], "source string, weight double")
    mixed = {r["source"]: r["count"] for r in mix_sources(docs, weights).groupBy("source").count().collect()}
    assert mixed["rare"] == pytest.approx(10_000, rel=0.05) and mixed["often"] == pytest.approx(10_000, rel=0.05)
    assert mix_sources(docs, weights).collect() == mix_sources(docs.repartition(7), weights).collect()
