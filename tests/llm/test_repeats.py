"""Removal of repeated passages against a direct search. All texts are made up."""

import hashlib
import random
import re

import pytest

from bazaar.llm import jobs, repeats
from bazaar.llm.automaton import SuffixAutomaton


def expected(rows):
    """(doc_id, words, removed, kept) of each row, by looking every window up in all smaller documents."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    last = float("inf")
    first = {}
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, last), last if i is None else i)
    found = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < (last if i is None else i):
                gone |= set(range(k, k + 13))
        found.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)

    def words(n, kinds=400):
        return [f"w{rng.randrange(kinds)}" for _ in range(n)]

    shared = [words(n) for n in (12, 13, 14, 40, 200)]
    phrase = words(9)  # shorter than a window, so never removed
    texts = [None, "", " ", "one", " ".join(words(13)), "a " * 50, "a " * 60, "A " * 60, "\x0b".join(words(30)), "é " * 20, "é " * 20]
    for _ in range(120):
        parts = [words(rng.randrange(30)), rng.choice(shared), phrase, words(5), rng.choice(shared)[rng.randrange(9) :], words(rng.randrange(9), 3)]
        texts.append("\n ".join(map(" ".join, parts)))
    texts += [texts[20]] * 3 + [" ".join(words(8000) + shared[4] * 2)]
    rng.shuffle(texts)
    found = list(enumerate(texts))
    return found + [found[30], (31, texts[32]), (None, texts[33]), (None, " ".join(words(20))), (-5, texts[34])]


@pytest.mark.parametrize("limits", [(100_000, 1_000_000), (50, 300)])  # the latter gives many shards and tasks
def test_agrees_with_a_direct_search(spark, scratch, monkeypatch, rows, limits):
    monkeypatch.setattr(repeats, "REFERENCE_WORDS", limits[0])
    monkeypatch.setattr(repeats, "LOOKED_UP_WORDS", limits[1])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, home int, words string")
    found = repeats.without_repeats(docs, scratch).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_job_gives_digests(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    found = jobs.documents_without_repeats(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected(rows)), key=str)


def test_no_documents(spark, scratch):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string"), scratch).isEmpty()


def test_automaton_finds_every_long_match():
    rng = random.Random(1)
    for _ in range(60):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(25))] for _ in range(4)]
        query, least = [rng.randrange(3) for _ in range(40)], rng.randrange(1, 7)
        runs = {tuple(t[i : i + least]) for t in texts for i in range(len(t) - least + 1)}
        assert SuffixAutomaton(texts).matched(query, least) == [i for i in range(least - 1, 40) if tuple(query[i - least + 1 : i + 1]) in runs]
