"""Passages that an earlier document has already, removed by matching against suffix automata.

A window is a run of `WINDOW` words. Of equal windows, those in the document with the smallest
doc_id stay; every word that any other covers goes. The reference is the corpus itself, so its
automata are cut into shards, and a document meets only those shards that may hold its words:

1. Each window is named by its *anchor*, the least hash of the five-word runs in it. Equal
   windows have equal anchors, and neighbours mostly share theirs, so these are few.
2. The *home* of an anchor is the first document with it, if another has it too. The windows of
   a home with its anchors form the reference; all others with these anchors are looked up.
3. The reference is dealt into shards of bounded size by home. A shard's automaton is sent to as
   many tasks as the passages to look up in it need, and these stream through it.
4. Windows that the home lacks although it has their anchor (at the edges of passages, or around
   a common phrase) are few; equal ones among them are found by grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.automaton import SuffixAutomaton
from bazaar.llm.batches import small_batches
from bazaar.llm.shingles import mixed

#: Words in a window, and in the runs that anchors are chosen from.
WINDOW, RUN = 13, 5
#: Words of the reference in one automaton, and of passages that one task looks up.
REFERENCE_WORDS, LOOKED_UP_WORDS = 100_000, 1_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: The id that rows without one are treated as.
_LAST = (1 << 63) - 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, parted by ASCII white space, and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    real = pc.not_equal(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word there
    return words.filter(real), np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[bounds - bounds[0]]


def _hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))[coded.indices.to_numpy()]


def _runs(words: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A hash of each run of `size` words."""
    n = max(len(words) - size + 1, 0)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = found * factor + words[i : i + n]
    return mixed(found)


def _anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each window."""
    least, width, wanted = _runs(words, RUN, _FACTORS[0]), 1, WINDOW - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least.view(np.int64)


def _identified(docs: DataFrame) -> DataFrame:
    """doc (its id), version (a hash that tells texts with the same id apart) and text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.col("text").cast("string").alias("text")).select(
        "doc", "text", F.xxhash64("text").alias("version"))


def document_anchors(docs: DataFrame) -> DataFrame:
    """doc and anchor for every run of windows with the same anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = split_words(batch.column(1))
            anchors, starts = _anchors(_hashes(words)), bounds[:-1]
            n = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
            at = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
            doc, anchor = np.repeat(batch.column(0).to_numpy(), n), anchors[at]
            new = np.ones(len(at), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(anchor[new])], ["doc", "anchor"])

    return _identified(docs).mapInArrow(run, "doc long, anchor long")


def passages(texts: DataFrame) -> DataFrame:
    """The passages of `texts` (doc, text, version, anchors, homes) whose anchors have one home:
    home, doc, version, start (the first word's place) and words (their hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = split_words(batch.column(1))
            hashes = _hashes(words)
            found: list[list] = [[], [], [], [], []]
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                known, homes = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                order = np.argsort(known)
                known, homes = known[order], homes[order]
                own = hashes[a:b]
                anchors = _anchors(own)
                at = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
                shared, home = known[at] == anchors, homes[at]
                ends = np.flatnonzero(np.append((shared[1:] != shared[:-1]) | (home[1:] != home[:-1]), True)) + 1
                for first, end in zip([0, *ends], ends):
                    if shared[first : first + 1].any():
                        for column, value in zip(found, (home[first], batch.column(0)[i].as_py(), batch.column(2)[i].as_py(), first, own[first : end + WINDOW - 1].tobytes())):
                            column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], ["home", "doc", "version", "start", "words"])

    return texts.select("doc", "text", "version", "anchors", "homes").mapInArrow(run, "home long, doc long, version long, start long, words binary")


def _reference_shards(spans: list[np.ndarray]) -> Iterator[SuffixAutomaton]:
    """Automata of the spans, each of about `REFERENCE_WORDS` words, one after another."""
    sizes = np.cumsum([0, *map(len, spans)])
    for part in np.split(np.arange(len(spans)), np.flatnonzero(np.diff(sizes[:-1] // REFERENCE_WORDS)) + 1):
        yield SuffixAutomaton(spans[i].tolist() for i in part)


def look_up(passages: DataFrame) -> DataFrame:
    """What the homes of the `passages` have of those in other documents: doc, version, start and
    end of each run of words to remove. Windows that the home lacks come one by one, with two
    hashes of their words (`one` and `other`, else null)."""
    shards = -(-(passages.where("doc = home").agg(F.sum(F.length("words"))).first()[0] or 1) // (8 * REFERENCE_WORDS))
    rows = passages.withColumn("shard", F.pmod(F.xxhash64("home"), F.lit(shards)))
    looked_up = rows.where("doc <> home")
    tasks = looked_up.groupBy("shard").agg(F.ceil(F.sum(F.length("words")) / (8 * LOOKED_UP_WORDS)).cast("int").alias("tasks"))
    queries = looked_up.join(tasks, "shard").withColumn("task", F.pmod(F.xxhash64("doc", "version", "start"), "tasks").cast("int"))
    reference = rows.where("doc = home").join(tasks, "shard").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))

    def run(table: pa.Table) -> pa.Table:
        home, doc, version, start = (table.column(c).to_numpy() for c in ("home", "doc", "version", "start"))
        words = [np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()]
        asked = np.flatnonzero(doc != home)
        held = [np.zeros(len(words[i]) - WINDOW + 1, bool) for i in asked]
        texts = [words[i].tolist() for i in asked]
        for automaton in _reference_shards([words[i] for i in np.flatnonzero(doc == home)]):
            for text, found in zip(texts, held):
                found[np.array(automaton.matched(text, WINDOW), np.int64) - WINDOW + 1] = True
        parts = []
        for i, found in zip(asked, held):
            edges = np.flatnonzero(np.diff(found, prepend=False, append=False)).reshape(-1, 2)
            lacking = np.flatnonzero(~found)
            first, last = np.append(edges[:, 0], lacking), np.append(edges[:, 1] - 1, lacking)
            hashes = [np.append(np.zeros(len(edges), np.int64), _runs(words[i], WINDOW, f)[lacking].view(np.int64)) for f in _FACTORS]
            parts.append(np.stack([np.full(len(first), doc[i]), np.full(len(first), version[i]), start[i] + first, start[i] + last + WINDOW, *hashes, np.arange(len(first)) < len(edges)]))
        doc, version, first, end, one, other, known = np.concatenate([np.zeros((7, 0), np.int64), *parts], axis=1)
        return pa.table({"doc": doc, "version": version, "start": first, "end": end, "one": pa.array(one, mask=known == 1), "other": pa.array(other, mask=known == 1)})

    return queries.unionByName(reference).groupBy("shard", "task").applyInArrow(run, "doc long, version long, start long, end long, one long, other long")


def repeated_runs(docs: DataFrame, folder: str) -> DataFrame:
    """doc, version, start and end of runs of words that cover all windows an earlier document has.
    Intermediate tables go to `folder`."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    anchors = document_anchors(docs)
    homes = stored(anchors.groupBy("anchor").agg(F.min("doc").alias("home"), F.max("doc").alias("last")).where("last > home").drop("last"), "homes")
    met = anchors.join(homes, "anchor").groupBy("doc").agg(F.collect_set(F.struct("anchor", "home")).alias("met"))
    texts = _identified(docs).join(met, "doc").select("doc", "text", "version", F.col("met.anchor").alias("anchors"), F.col("met.home").alias("homes"))
    found = stored(look_up(stored(passages(texts), "passages")), "found")
    lacking = found.where("one is not null")
    first = lacking.groupBy("one", "other").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("last > first")
    later = lacking.join(first, ["one", "other"]).where("doc > first")
    return found.where("one is null").unionByName(later.select(found.columns)).select("doc", "version", "start", "end")


def without_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by one space) of each row of `docs`.

    Words are parted by ASCII white space and compared as they are, by 64-bit hashes. Null texts have
    none. Rows that share a doc_id never remove each other's words; rows without one count as
    last. `docs` is read several times."""
    runs = repeated_runs(docs, folder).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = split_words(batch.column(1))
            lists = batch.column(2)
            spans = lists.flatten()
            base = np.repeat(bounds[:-1], pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, base + spans.field("start").to_numpy(), 1)
            np.add.at(depth, base + spans.field("end").to_numpy(), -1)
            stays = np.cumsum(depth)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(stays)])[bounds]
            kept = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(stays))), " ")
            n = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(n - np.diff(left)), kept], ["doc", "n_words", "n_removed", "kept"])

    rows = _identified(docs).join(runs, ["doc", "version"], "left").select("doc", "text", "runs")
    return rows.mapInArrow(run, "doc long, n_words long, n_removed long, kept string").select(
        F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")
