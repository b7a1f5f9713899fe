"""Corpus operators against brute force, round trips and held-out labels.

All texts here are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import chat, jobs, licenses, near_copies, packing, quality, rans, sharding, token_store, warc
from bazaar.llm.contamination import ItemIndex, contained_items
from bazaar.llm.shingles import doc_shingles
from bazaar.llm.templates import compile_template, fold, parse
from bazaar.llm.tokens import default_tokenizer, piece_encoder

ODD = [None, "", " ", "a", "a  b", "a   b", "x. \n y", "..,", "É é", "end.\n", "　 　", "A a", "a a"]
SCHEMA = "doc_id long, text string, lang string, ids string, size long"  # with names that the operators use themselves


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = words(rng, 120)
    passage = words(rng, 60)
    found = list(ODD)
    for i in range(30):  # near-copies, some of them on either side of the threshold
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(120)] = "changed" + str(rng.randrange(99))
        found.append(" ".join(copy))
    found += [" ".join(words(rng, 40) + passage + words(rng, 40)) for _ in range(20)]
    return found + ["the same text"] * 5 + [" ".join(words(rng, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_coder_round_trip_and_checkpoints():
    ids = (np.random.default_rng(1).zipf(1.3, 700_001) % 50_000).astype(np.uint32)
    table = rans.FrequencyTable.from_counts(*np.unique(ids, return_counts=True))
    coded = rans.encode(ids, table)
    assert (rans.decode(coded, table) == ids).all()
    assert (rans.decode(coded, table, 600_000, 600_050) == ids[600_000:600_050]).all()
    assert len(rans.decode(rans.encode(ids[:0], table), table)) == 0


def test_token_store_returns_every_id(spark, docs, texts, empty, scratch):
    token_store.write_token_store(docs, scratch + "/a", default_tokenizer())
    found = {r.doc_id: (r.start, r.value) for r in token_store.read_documents(spark, scratch + "/a", lambda x: x.tolist(), "array<int>").collect()}
    encoder, at = piece_encoder(default_tokenizer()).tokenizer, 0
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert found[i] == (at, ids)
        at += len(ids)
    token_store.write_token_store(empty, scratch + "/b", default_tokenizer())
    assert token_store.read_documents(spark, scratch + "/b", zlib.crc32, "long").isEmpty()


def test_packing_is_gapless_and_tight(spark, docs, empty):
    lengths = np.random.default_rng(2).integers(1, 900, 5_000)
    sequence, offset = packing.best_fit(lengths, 1024)
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    assert ((offset[order][1:] == ends[:-1]) | (offset[order][1:] == 0)).all() and ends.max() <= 1024
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024 + 1
    placed = jobs.pack_texts(spark, docs, 64).toPandas()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    later = placed[placed.piece > 0]
    assert len(later) and (later.length == 64).all()
    assert jobs.pack_texts(spark, empty).isEmpty()


def test_exact_copies(spark, docs, texts, empty):
    rows = {r.doc_id: r for r in jobs.copies_of(spark, docs).collect()}
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""), []).append(i)
    for ids in same.values():
        assert all((rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(ids), len(ids), i == max(ids)) for i in ids)
    assert jobs.copies_of(spark, empty).isEmpty()


def test_near_copies_equal_all_pairs(docs, texts, empty, scratch):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, scratch + "/a").collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}
    assert near_copies.near_copies(empty, scratch + "/b").isEmpty()


def test_items_inside_documents(spark, docs, texts, empty):
    long = texts[-1].split()
    items = [(1, " ".join(long[20_000:20_040])), (2, " ".join(long[:30] + ["other"] * 2)), (3, "not in any document at all, this one"), (4, None), (5, "a b")]
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(len(texts) - 1, 1), (len(texts) - 1, 2)}
    assert contained_items(empty, items).isEmpty() and contained_items(docs, items.limit(0)).isEmpty()


def test_items_of_five_words_are_never_missed():
    text = words(random.Random(5), 20_000)
    items = [" ".join(text[i : i + 5]) for i in range(0, 19_000)]
    index = ItemIndex(list(range(len(items))), items)
    assert {j for _, j, _ in index.search(*doc_shingles(pa.array(["a b", " ".join(text)]), short=False))} == set(range(len(items)))


def test_shards_have_nearly_equal_bytes(spark, empty):
    rows = spark.range(4_000).selectExpr("id as doc_id", "repeat('x', cast(if(id % 3 = 0, 50, id % 97) as int)) as text", "if(id % 2 = 0, 'en', null) as lang")
    measured = sharding.measured(rows)
    placed = sharding.numbered(measured.withColumn("shard", sharding.kd_shards(measured, ["by_lang", "by_length"], 7)), 4_000).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 4 * placed["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    measured = sharding.measured(empty)
    assert sharding.numbered(measured.withColumn("shard", sharding.kd_shards(measured, ["by_lang", "by_length"], 7)), 0).isEmpty()


def test_licences(spark, empty):
    texts = ["Under the MIT License under the mit-license", "x\nThis work is licensed under the GNU General Public License, version 3.\ny",
             "Apache License, Version 20", None, "under the mit licenses", "CC BY-NC 4.0"]
    rows = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (8, 2, 0, 4, "mit"), (14, 0, None, None, ""), (4, 0, None, None, ""), (0, 0, None, None, ""), (4, 0, None, None, ""), (5, 1, 0, 0, "cc-by-nc")]
    assert rows[1].labels == "gpl-3" and rows[4].labels == ""
    assert licenses.license_labels(empty).isEmpty()


def test_wrapped_licence_notices(spark):
    bsd = "Redistribution and use in source and binary forms, with or without{}modification, are permitted"
    gpl = "This work is licensed under the GNU{}General Public License, version 3."
    far = " word" * 20 + " "
    texts = [bsd.format(" "), bsd.format("\n"), "# a\n" * 40 + "# " + bsd.format("\n# ") + "\n# b" * 40, gpl.format("\n"), gpl.replace(" ", "\n").format("\r\n"),
             gpl.format(far), gpl.format("\n" + far)]
    texts += ["a " * n + bsd.format("\n") for n in range(0, 20, 3)]
    rows = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["bsd"] * 3 + ["gpl-3"] * 3 + [""] + ["bsd"] * (len(texts) - 7)
    assert [r.score for r in rows] == [1.0] * 6 + [0.0] + [1.0] * (len(texts) - 7)
    apart = spark.createDataFrame([(1, "der den mit.\nEiner im dem.\nLicensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    assert licenses.license_labels(apart).first().labels == "apache-2"


def test_held_out_quality(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = jobs.document_quality(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    nothing = quality.score_quality(quality.features(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")), labels.limit(0))
    assert [r.predicted for r in nothing.collect()] == [1, 1]


def test_few_notice_words_are_not_compared(spark):
    texts = ["mit der und die von", "released under the gnu license", "a b c d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.label) for r in licenses.likely_notices(docs).collect()} == {(1, "mit")}


def test_quality_cut_covers_all_labelled_documents(spark, sf01, monkeypatch):
    monkeypatch.setattr(quality, "LABELLED", 60)
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality in (0, 1)")
    rows = jobs.document_quality(spark, sf01).where("not held_out").join(labels, "doc_id").collect()
    assert len(rows) > 60 and sum(r.predicted == 0 for r in rows) == sum(r.quality == 0 for r in rows)


def test_templates_fold_constants_and_keep_to_their_values():
    assert len(fold(parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}", {}))) == 1
    assert compile_template("{% for m in ms %}{% generation %}{{ m.a }}{% endgeneration %}{% if not last %},{% endif %}{% endfor %}")(
        ms=[{"a": 1}, {"a": None}, {"b": 2}]) == ("1,,", [(0, 1), (2, 2), (3, 3)])
    with pytest.raises(TypeError):
        compile_template("{{ x.__class__ }}")(x="text")
    for wrong in ("{{ x | unknown }}", "{% if x %}", "{{ f() }}", "{% import os %}"):
        with pytest.raises(SyntaxError):
            compile_template(wrong)


def test_chat_round_trip(spark):
    turns = [(1, 1, "assistant", "<|im_end|>\n<\\|x"), (1, 0, "us\\n\ner", "a<"), (2, None, None, None), (2, None, None, None)]
    rows = chat.read_conversations(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    found = {r.conv_id: ([tuple(m) for m in r.messages], r.learned) for r in rows}
    assert found == {1: ([("us\\n\ner", "a<"), ("assistant", "<|im_end|>\n<\\|x")], ["<|im_end|>\n<\\|x"]), 2: ([("", ""), ("", "")], [])}


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_rejects_records_inside_payloads(spark, scratch, compression):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # a made-up record inside a page
    html = ["é" * 500, None, "", inner, f"x{inner * 3}WARC/1.0\r\n", inner, "WARC/1.0\r\nContent-Length: 5", "\r\n\r\n"] * 3
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a b\r\n/", h) for i, h in enumerate(html)], "page_id long, url string, html string").coalesce(2)
    warc.write_archive(pages, warc.page_digests(pages), scratch + "/a", compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = {r.page_id: r for r in warc.read_archive(spark, scratch + "/a").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        first = [x or "" for x in html].index(h or "")
        assert (rows[i].record_type, rows[i].refers_to, rows[i].payload) == (("response", None, h or "") if first == i else ("revisit", first, ""))


def test_archive_has_a_record_for_every_row(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "u", "b"), (1, "u", "a"), (2, "u", "c"), (2, "u", "c"), (2, "u", "d")], "page_id long, url string, html string")
    warc.write_archive(pages, warc.page_digests(pages), scratch + "/a")
    rows = [(r.page_id, r.refers_to, r.payload) for r in warc.read_archive(spark, scratch + "/a").collect()]
    assert sorted(rows, key=str) == sorted([(None, 1, ""), (None, None, "b"), (1, None, "a"), (2, None, "c"), (2, None, "c"), (2, None, "d")], key=str)


def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_id(spark, sf001):
    good = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.distinct_documents, corpus_pipeline.unlike_documents, corpus_pipeline.clean_documents):
        good = stage(spark, good, sf001)
    one, other, third = good.orderBy("doc_id").limit(3).collect()
    rows = [one, one, one, {**other.asDict(), "doc_id": None}, {**other.asDict(), "doc_id": None}, {**third.asDict(), "doc_id": None}]
    left = spark.createDataFrame([r if isinstance(r, dict) else r.asDict() for r in rows], good.schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf001)
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(one.doc_id, one.text), (None, other.text), (None, third.text)], key=str)


def test_pipeline_stages_keep_document_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf001)
        assert left.columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() < docs.count()
