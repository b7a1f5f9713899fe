"""Fill-in-the-middle examples: texts cut in three at ends of lines, sentences or words, and
put together again with the middle last, so that a model learns to fill gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from bazaar.llm.batches import small_batches
from bazaar.llm.wavelet import WaveletMatrix

#: What marks the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of characters, by the signs in them; all others are in class 0.
CLASSES = {1: b" \t", 2: b".!?", 3: b"\n"}
#: The classes whose characters end a unit. What follows the last of them is a unit too.
UNITS = {"line": (3,), "sentence": (2, 3), "word": (1, 3)}
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _signs in CLASSES.items():
    _CLASS_OF[list(_signs)] = _number


def cut_texts(texts: pa.Array, draws: np.ndarray, unit: str) -> tuple[np.ndarray, pa.Array]:
    """How many units each text has, and the three parts of all texts in one array. `draws` has
    two numbers for a text: modulo (units + 1), they say after how many units it is cut."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    signs = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    start, end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    matrix = WaveletMatrix(_CLASS_OF[signs], 2)

    def ends_before(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in UNITS[unit])

    first = ends_before(start)
    whole = ends_before(end) - first
    open_end = (end > start) & (ends_before(np.maximum(end - 1, start)) - first == whole)
    n = whole + open_end

    def after(units: np.ndarray) -> np.ndarray:
        """The first place with so many ends of units before it, by bisection; else the text's end."""
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = ends_before(middle) - first >= units
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low

    cuts = np.sort(draws % (n + 1)[:, None], axis=1)
    places = np.column_stack([start, after(cuts[:, 0]), after(cuts[:, 1])]).ravel()
    places = np.append(places, end[-1:]) + bounds[0]
    return n, pa.LargeStringArray.from_buffers(len(texts) * 3, pa.py_buffer(places), data or pa.py_buffer(b""))


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """doc_id, n (units of the text), form, prefix, middle and output for each row of `docs`.

    `percent` of the texts are rearranged, of which `suffix_first` percent have the suffix before
    the prefix (form spm, else psm). The others stay as they are (form plain, without parts), as do
    empty and null texts and those that contain a mark. All choices depend on the doc_id and
    the seed alone; rows without a doc_id share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.transform(F.array(*(F.lit(8 * i + 1) for i in range(4))), lambda at: F.conv(F.substring("digest", at, F.lit(8)), 16, 10).cast("long"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (F.col("draws")[2] % 100 >= percent), "plain")
            .when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm"))
    rows = docs.select("doc_id", text.alias("text"), digest.alias("digest")).withColumn("draws", draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, parts = cut_texts(batch.column(1), np.column_stack([batch.column(i).to_numpy() for i in (2, 3)]), unit)
            triples = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * 3, parts.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), batch.column(4), triples], ["doc_id", "n", "form", "parts"])

    cut = (rows.select("doc_id", "text", F.col("draws")[0].alias("one"), F.col("draws")[1].alias("other"), form.alias("form"))
           .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, parts array<string>"))
    prefix, middle, suffix = (F.col("parts")[i] for i in range(3))
    output = (F.when(F.col("form") == "plain", F.concat(prefix, middle, suffix))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    rearranged = F.col("form") != "plain"
    return cut.select("doc_id", "n", "form", F.when(rearranged, prefix).alias("prefix"), F.when(rearranged, middle).alias("middle"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made an output of that form from."""

    def between(mark: str, following: str | None) -> Column:
        return F.substring_index(F.substring_index(output, following, 1) if following else output, mark, -1)

    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))))
