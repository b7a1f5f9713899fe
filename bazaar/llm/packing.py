"""Best-fit packing of token pieces into sequences of a fixed length.

Pieces are dealt into lots of about `LOT` rows. In each lot, pieces and gaps are
kept sorted by size and matched in rounds, the longest pieces first: a round sends
all pieces of one length to their successor gaps, the smallest that hold them. The
pieces' ranks decide which piece gets which gap; then the gaps shrink, and the next
round begins. A lot leaves at most one sequence half empty that others could have
filled, so lots cost about one sequence in tens of thousands.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.tokens import piece_encoder

LOT = 1 << 16


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The ids of each text, `end_id` last, cut into pieces of at most `capacity`: doc_id,
    piece, start, length, ids_crc32. Only the first piece of a cut document is shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            ids, counts = encoder.encode_ended(batch.column(1), end_id)
            n = -(-counts // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            end = counts[row] - (n[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            at = np.repeat(np.cumsum(counts) - counts, n)
            ids = ids.astype("<u4", copy=False)
            crc = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(at + start, at + end)), np.int64, len(row))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, end - start, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths lie between 1 and `capacity`."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    ranked = np.argsort(-lengths, kind="stable")
    gaps: dict[int, list[np.ndarray]] = defaultdict(list)
    held, opened = 0, 0  # bit g of `held`: some sequence has a gap of g

    def put(gap: int, sequences: np.ndarray) -> None:
        nonlocal held
        if gap and len(sequences):
            gaps[gap].append(sequences)
            held |= 1 << gap

    for pieces in np.split(ranked, np.flatnonzero(np.diff(lengths[ranked])) + 1) if len(lengths) else []:
        length = int(lengths[pieces[0]])
        while len(pieces):
            if not held >> length:
                new = -(-len(pieces) // (capacity // length))
                put(capacity, np.arange(opened, opened + new))
                opened += new
            fitting = held >> length
            gap = length + (fitting & -fitting).bit_length() - 1
            sequences = np.concatenate(gaps.pop(gap))
            held &= ~(1 << gap)
            each = gap // length
            used = min(len(sequences), -(-len(pieces) // each))
            now, pieces = pieces[: used * each], pieces[used * each :]
            rank = np.arange(len(now))
            sequence[now] = sequences[rank // each]
            offset[now] = capacity - gap + rank % each * length
            last = len(now) - (used - 1) * each
            put(gap, sequences[used:])
            put(gap - each * length, sequences[: used - 1])
            put(gap - last * length, sequences[used - 1 : used])
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, n_pieces: int) -> DataFrame:
    """`pieces` with sequence_id and offset. Needs doc_id, piece and length; n_pieces is
    their number. Empty input gives no rows; a length over `capacity` fails the job."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        if (rows["length"] > capacity).any():
            raise ValueError("a piece is longer than a sequence")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="lot").assign(sequence_id=sequence * lots + key[0], offset=offset)

    lots = max(1, -(-n_pieces // LOT))
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("lot").applyInPandas(run, schema)
