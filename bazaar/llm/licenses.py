"""Licence notices in documents: fixed phrases, and passages that contain a notice's words."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices whose words, in any order, make up a passage's licence.
TEMPLATES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2": "apache-2",
    "licensed under cc by nc": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is dedicated to the public domain": "public-domain",
}
CONTAINMENT = 0.8
#: Consecutive words that a wrapped notice may take, as up to a fifth of them may be others: with
#: more room, the words of a short notice come together by chance.
RUNS = {t: int(len(t.split()) / CONTAINMENT) for t in TEMPLATES}

#: ASCII characters that are neither digits nor letters, as text is before lower-casing.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(text, _GAPS, " "))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base (places of all phrases), first_word and last_word (their
    smallest and largest start) and base_labels, an array. A null text is an empty one."""
    words = _words(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select("doc_id", words.alias("words")).withColumn(
        "n_words", F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).cast("long"))
    low = F.lower("words")
    named = F.lit(False)
    for phrase in PHRASES:
        named |= F.contains(low, F.lit(phrase))
    # Two spaces around every word let neighbouring places end and begin with their own.
    spread = F.when(named, F.concat(F.lit("  "), F.replace(_ascii_lower(F.col("words")), F.lit(" "), F.lit("  ")), F.lit("  ")))
    rows = rows.select("doc_id", "n_words", spread.alias("spread"))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        key = " " + phrase.replace(" ", "  ") + " "
        text = F.col("spread")
        n = (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(key), F.lit("")))) / len(key)
        found = F.contains(text, F.lit(key))
        counts.append(F.coalesce(n.cast("long"), F.lit(0)))
        firsts.append(F.when(found, F.floor(_spaces(F.substring_index(text, key, 1)) / 2)))
        lasts.append(F.when(found, F.col("n_words") - len(phrase.split()) - F.floor(_spaces(F.substring_index(text, key, -1)) / 2)))
        labels.append(F.when(found, F.lit(label)))
    return rows.select("doc_id", "n_words", sum(counts, F.lit(0)).cast("long").alias("n_base"), F.least(*firsts).cast("long").alias("first_word"),
                       F.greatest(*lasts).cast("long").alias("last_word"), F.array_compact(F.array(*labels)).alias("base_labels"))


def template_index(docs: DataFrame) -> tuple[list[str], list[tuple[str, str, list[str], int]]]:
    """All words of the templates from the rarest to the most frequent, and for each template: its text, label, distinct words from the rarest to the most
    frequent over all documents, and how many of them a passage must have."""
    vocabulary = sorted({w for t in TEMPLATES for w in t.split()})
    text = F.concat(F.lit(" "), F.lower(_words(F.coalesce(F.col("text").cast("string"), F.lit("")))), F.lit(" "))
    counts = docs.select(text.alias("text")).agg(
        *(F.count_if(F.contains("text", F.lit(f" {w} "))).alias(w) for w in vocabulary)).first()
    vocabulary.sort(key=lambda w: (counts[w], w))
    ordered = {t: [w for w in vocabulary if w in t.split()] for t in TEMPLATES}
    return vocabulary, [(t, TEMPLATES[t], words, math.ceil(CONTAINMENT * len(words))) for t, words in ordered.items()]


def likely_notices(docs: DataFrame) -> DataFrame:
    """Passages and the templates that they may hold, at least one row for each pair that
    shares `CONTAINMENT` of the template's distinct words. A passage is a line, or as many consecutive words
    as `RUNS` states, whatever line they stand in, so that wrapped notices are found as well.

    A passage can only qualify if it has one of the template's rarest words, those beyond
    which too few are left (prefix); and if, from the first shared word on, the passage has
    enough words of any template left (position). An index from rare words to templates
    finds the pairs.
    """
    vocabulary, index = template_index(docs)
    rare = sorted({w for _, _, words, need in index for w in words[: len(words) - need + 1]})
    entries = docs.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"), F.lit(need).alias("need"), F.lit(RUNS[text]).alias("run"), F.lit(i).alias("position"), F.lit(word).alias("word"))
        for text, label, words, need in index for i, word in enumerate(words[: len(words) - need + 1])))))
    fewest = min(need for *_, need in index)
    likely = F.lit(False)
    for word in rare:
        likely |= F.contains("spaced", F.lit(f" {word} "))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("spaced", F.concat(F.lit(" "), F.lower(_words(F.col("text"))), F.lit(" ")))
    longest = max(RUNS.values())  # so many consecutive words lie in two neighbouring parts of that size
    parts = texts.select("doc_id", F.when(likely, F.split("text", "\n")).alias("lines"),
                         F.when(likely, F.regexp_extract_all(_words(F.col("text")), F.lit(f"(?:[^ ]++ ?+){{1,{longest}}}+"), F.lit(0))).alias("parts"))
    pairs = F.zip_with("parts", F.slice("parts", 2, F.greatest(F.size("parts"), F.lit(1))), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    passages = parts.select("doc_id", F.explode_outer(F.concat(
        F.transform("lines", lambda text: F.struct(text.alias("text"), F.lit(True).alias("is_line"))),
        F.transform(pairs, lambda text: F.struct(text.alias("text"), F.lit(False).alias("is_line"))))).alias("p"))
    sets = (passages.select("doc_id", "p.is_line", F.split(_ascii_lower(_words(F.col("p.text"))), " ").alias("passage"))
            .where(F.size("passage") >= fewest).withColumn("known", F.array_intersect(F.array(*map(F.lit, vocabulary)), "passage")))
    hits = sets.withColumn("word", F.explode(F.array_intersect("known", F.array(*map(F.lit, rare))))).join(F.broadcast(entries), "word")
    return hits.where(F.size("known") - F.array_position("known", F.col("word")) + 1 >= F.col("need"))


def matching_notices(docs: DataFrame) -> DataFrame:
    """doc_id, label and containment of every template that a passage holds, compared exactly."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("passage") - F.col("run"), F.lit(0)) + 1),
                       lambda start: F.size(F.array_intersect("words", F.slice("passage", start, F.col("run")))))
    shared = F.size(F.array_intersect("words", "passage"))
    return (likely_notices(docs).where(shared >= F.col("need")).withColumn("shared", F.when(F.col("is_line"), shared).otherwise(F.array_max(runs)))
            .where(F.col("shared") >= F.col("need")).groupBy("doc_id", "label").agg(F.max(F.col("shared") / F.size("words")).alias("containment")))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document: the columns of `phrase_places`, base_labels and labels as
    sorted comma-joined text, and score: 1 for a phrase, else the best passage's containment."""
    notices = matching_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    joined = phrase_places(docs).join(notices, "doc_id", "left")
    labels = F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
