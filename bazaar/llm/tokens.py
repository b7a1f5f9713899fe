"""Token ids of text columns, batch by batch inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bazaar.llm.batches import SLICE_BYTES

#: Distinct pieces remembered by a Python worker.
REMEMBERED = 400_000

#: White space, and signs that are neither white space nor part of a word.
_WHITE, _SIGN = r"\x09-\x0D\x{85}\pZ", r"[^\x09-\x0D\x{85}\pZ\pL\pN]"
#: Texts in which a cut before every space, or also around marks and line ends, could part a word.
_SPACE_RUN = rf"[{_WHITE}] (?:[{_WHITE}]|\z)|\x00"
_MARK_RUN = rf"(?:{_SIGN}|[{_WHITE}])[.,]|[{_WHITE}]\n|\n[{_WHITE}]"


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PieceEncoder:
    """Encodes texts with a byte-level BPE file of the `tokenizers` library.

    The vocabulary's split pattern starts a new word at every space, full stop,
    comma and line end, except within runs of signs or white space. A text is
    therefore the sum of pieces cut there, and each distinct piece has to be
    encoded only once. Texts with such runs are cut at spaces only, or not at all.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _keep_common(self) -> None:
        """Forget the pieces that came up in one slice only, or all if too many would stay."""
        kept = np.flatnonzero(self._uses > 1)
        if len(kept) > REMEMBERED // 2:
            return self._forget()
        pieces, counts = list(self._index), np.diff(self._ends)
        self._ids = self._ids[np.repeat(self._uses > 1, counts)]
        self._ends = np.concatenate([[0], np.cumsum(counts[kept])])
        self._index = {pieces[i]: n for n, i in enumerate(kept.tolist())}
        self._uses = np.ones(len(kept), np.int64)

    def _raw(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def _look_up(self, pieces: list[str]) -> np.ndarray:
        if len(self._index) > REMEMBERED:
            self._keep_common()
        index = self._index
        found = np.fromiter(map(index.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            new = [pieces[i] for i in unknown.tolist()]
            ids, counts = self._raw(new)
            found[unknown] = np.arange(len(index), len(index) + len(new))
            index.update(zip(new, range(len(index), len(index) + len(new))))
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])
        self._uses[found] += 1  # the pieces of a slice are distinct
        return found

    def _encode_pieces(self, texts: pa.Array, cuts: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
        for mark, cut in cuts.items():
            texts = pc.replace_substring(texts, mark, cut)
        parts = pc.split_pattern(texts, "\0")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        pieces = parts.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        bounds -= bounds[0]
        entry = self._look_up(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(np.diff(self._ends)[entry])])
        ids = pa.LargeListArray.from_arrays(self._ends, self._ids).take(pa.array(entry)).flatten().to_numpy()
        return ids, before[bounds[1:]] - before[bounds[:-1]]

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False)
        runs = pc.match_substring_regex(texts, _MARK_RUN).to_numpy(zero_copy_only=False)
        spaces = {" ": "\0 "}
        kinds = ((~whole & ~runs, spaces | {".": "\0.", ",": "\0,", "\n": "\0\n\0"}), (~whole & runs, spaces), (whole, None))
        found: list = [None] * len(texts)
        for chosen, cuts in kinds:
            if chosen.any():
                part = texts.filter(pa.array(chosen))
                ids, counts = self._raw(part.to_pylist()) if cuts is None else self._encode_pieces(part, cuts)
                if chosen.all():
                    return ids, counts
                for i, own in zip(np.flatnonzero(chosen), np.split(ids, np.cumsum(counts)[:-1])):
                    found[i] = own
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text.
        A null text is an empty one."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        slice_of = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slice_of)) + 1), len(texts)]
        done = [self._encode_slice(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])

    def encode_ended(self, texts: pa.Array, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, with `end_id` appended to each text's ids."""
        ids, counts = self.encode(texts)
        return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32, copy=False), counts + 1


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file; it outlives a task."""
    return PieceEncoder(path)
