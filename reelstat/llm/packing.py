"""Packing documents into fixed-length token sequences along a space-filling curve.

Each document's tokens are counted in hashed buckets, and the counts are
projected to a few dimensions. The Hilbert curve orders the points so that
documents near each other on it are alike. Sorted by their place on the curve,
documents are laid end to end and cut into sequences, so a sequence holds
neighbours and has no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.arrow import with_text_columns
from reelstat.llm.bpe import SPLIT_PATTERN, read_ranks
from reelstat.session import keep

LENGTH = 1024
DIMENSIONS = 4
BITS = 12
_BUCKETS = 256
_DIRECTIONS = np.random.default_rng(7).standard_normal((_BUCKETS, DIMENSIONS))


def hilbert_key(point: list[int], bits: int) -> int:
    """Place of a grid point on the Hilbert curve through a cube of side ``2 ** bits``.

    From the highest bit down, the sub-cube that holds the point is looked up
    in its frame's Gray-code order, and the frame is turned for the next bit.
    """
    n = len(point)
    mask = (1 << n) - 1
    entry, turn, key = 0, 0, 0
    for level in range(bits - 1, -1, -1):
        corner = 0
        for axis, value in enumerate(point):
            corner |= (value >> level & 1) << axis
        seen = corner ^ entry
        seen = (seen >> turn | seen << (n - turn)) & mask  # into the frame of this sub-cube
        order = seen
        shift = 1
        while shift < n:
            order ^= order >> shift
            shift *= 2
        key = key << n | order
        if order:
            even = (order - 1) & ~1
            start = even ^ even >> 1
            flips = order if order & 1 else order - 1
            axis = ((flips + 1) & ~flips).bit_length() - 1
        else:
            start, axis = 0, 0
        start = (start << turn | start >> (n - turn)) & mask
        entry ^= start
        turn = (turn + axis % n + 1) % n
    return key


def curve_key(buckets: np.ndarray) -> int:
    """Place of a document on the curve, from its tokens' buckets."""
    counts = np.sqrt(np.bincount(buckets, minlength=_BUCKETS))
    norm = float(np.linalg.norm(counts)) or 1.0
    spread = 1 / (1 + np.exp(-2 * (counts / norm) @ _DIRECTIONS))
    return hilbert_key(np.minimum(spread * 2**BITS, 2**BITS - 1).astype(int).tolist(), BITS)


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder of a rank file, and each token's bucket; kept by the Python worker for its next tasks."""
    ranks = read_ranks(rank_file)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = np.arange(max(ranks.values(), default=0) + 1, dtype=np.int64)
    return encoding, ids * 2654435761 % 2**32 >> 24


def pack(
    docs: DataFrame, rank_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text",
    length: int = LENGTH,
) -> DataFrame:
    """All documents as pieces of sequences of at most ``length`` tokens.

    ``rank_file`` holds a byte-level tokenizer's tokens by rank and is read on the driver.
    A document is its text's tokens and then ``end_id``; a null text has only
    that. Columns: ``key``, ``start`` (tokens of the document before the
    piece), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` of the piece in its sequence. What is left
    at the end of a task's stretch of the curve is cut at powers of two, so
    these sequences need no padding either. Repeated rows are packed each.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable[[bytes], tuple]:
        encoding, buckets = _encoder(ranks.value)

        def place(value: bytes) -> tuple:
            ids = np.array([*encoding.encode_ordinary(value.decode()), end_id], "<u4")
            narrow = ids.astype("<u2") if int(ids.max()) < 2**16 else ids
            return curve_key(buckets[ids[:-1]]), len(ids), narrow.tobytes()

        return place

    placed = with_text_columns(
        docs.select(key, text), text, "place bigint, doc_tokens bigint, ids binary", start
    ).select(key, "place", "doc_tokens", "ids")
    ordered = (
        keep(placed, "placed", compression="zstd")
        .df.repartitionByRange("place", key)
        .sortWithinPartitions("place", key)
        .withColumn("stretch", F.spark_partition_id())
    )
    kind = dict(docs.dtypes)[key]
    schema = (
        f"`{key}` {kind}, start bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    )
    return ordered.mapInArrow(_cut(length, key), schema)


def _cut(length: int, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple] = []  # of the open sequence: key, start, ids, document's tokens
        filled, number, base, kind = 0, 0, 0, None

        def close(sequence: list[tuple], out: list[tuple]) -> None:
            nonlocal number
            at = 0
            for owner, begin, ids, tokens in sequence:
                out.append((owner, begin, ids.tobytes(), tokens, base + number, at))
                at += len(ids)
            number += 1

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*out)) if out else [()] * 6
            types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [key, "start", "ids", "doc_tokens", "sequence_id", "offset"]
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            out: list[tuple] = []
            kind = batch.schema.field(key).type
            columns = (batch.column(name) for name in (key, "doc_tokens", "ids", "stretch"))
            for owner, tokens, data, stretch in zip(*(c.to_pylist() for c in columns)):
                base = stretch << 40
                ids = np.frombuffer(data, "<u2" if len(data) == 2 * tokens else "<u4").astype("<u4")
                begin = 0
                while begin < tokens:
                    taken = ids[begin : begin + length - filled]
                    pieces.append((owner, begin, taken, tokens))
                    begin += len(taken)
                    filled += len(taken)
                    if filled == length:
                        close(pieces, out)
                        pieces, filled = [], 0
            yield batch_of(out)
        out = []
        while filled:  # the rest, cut at powers of two
            room = 1 << (filled.bit_length() - 1)
            filled -= room
            sequence: list[tuple] = []
            while room:
                owner, begin, ids, tokens = pieces.pop(0)
                sequence.append((owner, begin, ids[:room], tokens))
                if len(ids) > room:
                    pieces.insert(0, (owner, begin + room, ids[room:], tokens))
                room -= min(room, len(ids))
            close(sequence, out)
        if kind is not None:
            yield batch_of(out)

    return run


