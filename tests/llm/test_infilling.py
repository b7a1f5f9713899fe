"""Fill-in-the-middle examples against regular expressions. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import infilling, jobs
from bazaar.llm.wavelet import WaveletMatrix

UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^ \t\n]*[ \t\n]|[^ \t\n]+"}
ODD = [None, "", "\n", "\n\n", "a", "a\n", "a\nb", "é\nşəx\n日本語", "has <P> in it\nand more", "<M", "<\n<S\n", "a b. c!\n d", " ", "x\r\ny\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return ODD + ["".join(rng.choice("abé日 \t.\n\n<") for _ in range(rng.randrange(400))) for _ in range(60)] + ["line ü\n" * 200_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "n", "f") for i, t in enumerate(texts)], "doc_id long, text string, digest string, form string")


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_agree_with_a_regular_expression(docs, texts, unit):
    made = infilling.fill_in_middle(docs, unit, percent=80, suffix_first=30, seed=3)
    found = {r.doc_id: r for r in made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()}
    forms = set()
    for i, text in enumerate(texts):
        text, row = text or "", found[i]
        units = re.findall(UNITS[unit], text)
        h = [int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
        forms.add(row.form)
        assert (row.n, row.back) == (len(units), text)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80:
            assert (row.form, row.output, row.prefix, row.middle) == ("plain", text, None, None)
        elif h[3] % 100 < 30:
            assert (row.form, row.output) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (row.form, row.output) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "spm", "psm"}


def test_ranks_count_symbols():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, at = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert (matrix.rank(symbol, at) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()


def test_job_restores_every_text(spark, scratch, docs, texts):
    docs.union(docs.where("doc_id < 5")).write.parquet(scratch + "/documents.parquet")
    found = jobs.middle_last_documents(spark, scratch).collect()
    assert len(found) == len(texts) + 5
    assert all(r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in found)


def test_rows_without_an_id_and_no_rows(docs):
    assert infilling.fill_in_middle(docs.where("false")).isEmpty()
    assert infilling.fill_in_middle(docs.selectExpr("null as doc_id", "text")).where("doc_id is null").count() == docs.count()
