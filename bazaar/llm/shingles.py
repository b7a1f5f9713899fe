"""Five-word shingles of texts as 64-bit hashes, batch by batch inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with their bits spread evenly over all 64; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    return x * np.uint64(0x81DADEF4BC2DD44D)


def doc_shingles(texts: pa.Array, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, in order and with repeats, and where each
    text's shingles end. Words are parted by ASCII white space, A-Z in lower case.

    A text of one to four words is one shingle if `short`, else it has none. Null is empty."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    code = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty word there.
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    bounds = bounds - bounds[0]
    if empty >= 0:
        real = code != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        code = code[real]
    word = hashes[code]
    n_words = np.diff(bounds)
    rolled = np.zeros(len(word), np.uint64)
    for i in range(WORDS):
        rolled[: len(word) - i] = rolled[: len(word) - i] * _FACTOR + word[i:]
    n = np.maximum(n_words - WORDS + 1, 0)
    if short:
        few = np.flatnonzero((n_words > 0) & (n_words < WORDS))
        for i in few:
            rolled[bounds[i]] = xxhash.xxh3_64_intdigest(word[bounds[i] : bounds[i + 1]].tobytes())
        n[few] = 1
    at = np.repeat(bounds[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return mixed(rolled[at]), np.cumsum(n)
