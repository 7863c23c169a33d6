"""Exact removal of repeated passages by a depth-limited radix sort of suffixes.

Every suffix of every text is ordered through its first ``depth`` bytes only:
suffixes that are still equal there are the repeated windows of that many
bytes. The sort deals suffixes by their most significant digit and goes on
only with groups that hold more than one, in three passes:

1. The first digit of a window is the block of ``BLOCK`` bytes with the smallest
   hash in it. Equal windows have it at the same place. Neighbouring windows share
   it, so they move through the sort as one run: one row for about 32 suffixes.
2. The second digit is all that a run's windows cover. Where it is equal, all
   windows of the run are repeated, and only the first run goes on.
3. Runs that share a block but not their whole stretch are taken apart into
   single windows.

Only rows of a few numbers are dealt by digit. Texts meet their repeated windows
by one exchange, which the last two passes share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.llm.arrow import with_text_columns
from reelstat.llm.expressions import let, whole
from reelstat.session import keep

#: Windows of this many bytes are repeated or not.
DEPTH = 100
#: Bytes of the first digit; a power of two.
BLOCK = 32
#: Longer texts are read in stretches of this many windows, to bound memory.
STRETCH = 1 << 22
_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) | 1 for b in range(256)], np.uint64)


def block_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``BLOCK`` bytes from each position on; each pass doubles the bytes covered."""
    rolled, factor, width = _BYTES[data], 0x9E3779B97F4A7C15, 1
    while width < BLOCK:
        rolled = rolled[:-width] * np.uint64(factor) + rolled[width:]
        factor = factor * factor % 2**64
        width *= 2
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    return rolled ^ rolled >> np.uint64(32)


def suffix_runs(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their smallest block.

    Returns each run's block hash, the block's distance from the run's start,
    the start, and the number of windows.
    """
    parts = []
    for base in range(0, len(text) - depth + 1, STRETCH):
        hashes = block_hashes(np.frombuffer(text, np.uint8)[base : base + STRETCH + depth - 1])
        low = np.uint64(2**32 - 1)
        # The smallest hash of each window, and of equal ones the leftmost.
        least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        blocks, width = depth - BLOCK + 1, 1
        while width < blocks:
            step = min(width, blocks - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        counts = np.diff(np.append(starts, len(place)))
        at = place[starts]
        parts.append((hashes[at].view(np.int64), at - starts, starts + base, counts))
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _dealt_runs(depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (row, text) to rows of runs.

    A run that equals an earlier one of the same Arrow batch is known to be
    repeated. It has no ``stretch`` and a digit of its own, so a passage
    that fills the corpus sends one row per batch to its digit's task.
    """

    def of_text(text: bytes) -> tuple[np.ndarray, ...]:
        digits, shifts, starts, counts = suffix_runs(text, depth)
        digest = xxhash.xxh3_64_intdigest
        ends = starts + counts + (depth - 1)
        stretches = [
            digest(text[a:b], s) for a, b, s in zip(starts.tolist(), ends.tolist(), shifts.tolist())
        ]
        return digits, np.array(stretches, np.uint64).view(np.int64), starts, counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.Table.from_batches([batch]).sort_by([("key", "ascending"), ("tie", "ascending")])
            # Null keys come first in the order of places.
            nulls = batch.column("key").null_count
            order = np.roll(np.arange(len(batch)), nulls)
            batch = batch.take(pa.array(order))
            found = [of_text(value.as_py()) for value in batch.column("text")]
            sizes = [len(runs[0]) for runs in found]
            owner = np.repeat(np.arange(len(found)), sizes)
            if not len(owner):
                continue
            digits, stretches, starts, counts = (np.concatenate(c) for c in zip(*found))
            first = np.zeros(len(owner), bool)
            first[np.unique(stretches, return_index=True)[1]] = True
            # Neighbouring runs that are known to be repeated become one.
            joined = np.zeros(len(owner), bool)
            joined[1:] = ~first[1:] & ~first[:-1] & (owner[1:] == owner[:-1])
            heads = np.flatnonzero(~joined)
            counts = np.add.reduceat(counts, heads)
            owner, starts, first = owner[heads], starts[heads], first[heads]
            stretches, digits = stretches[heads], digits[heads]
            apart = stretches ^ (starts * 0x9E3779B97F4A7C1 + owner)
            columns = batch.select(["key", "tie"]).take(pa.array(owner)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.combine_chunks() for c in columns.columns),
                    pa.array(np.where(first, digits, apart)),
                    pa.array(stretches, mask=~first),
                    pa.array(starts),
                    pa.array(counts),
                ],
                names=["key", "tie", "digit", "stretch", "start", "windows"],
            )

    return run


def _sorted_runs(texts: DataFrame, depth: int) -> DataFrame:
    """First two passes: runs that are ``repeated`` as a whole, and those to be taken apart."""
    flat = texts.select("row.*", F.col("text").cast("binary").alias("text"))
    schema = (
        f"key {dict(flat.dtypes)['key']}, tie int, digit bigint, stretch bigint, "
        "start bigint, windows bigint"
    )
    equal = Window.partitionBy("digit", "stretch").orderBy("key", "tie", "start")
    group = Window.partitionBy("digit")
    return (
        flat.mapInArrow(_dealt_runs(depth), schema)
        .repartition("digit")
        .withColumn("repeated", F.isnull("stretch") | (F.row_number().over(equal) > 1))
        .withColumn("mixed", F.min("stretch").over(group) != F.max("stretch").over(group))
        .where("repeated or mixed")
        .select(F.struct("key", "tie").alias("row"), "digit", "start", "windows", "repeated")
    )


def _repeated_windows(texts: DataFrame, mixed: DataFrame, depth: int) -> DataFrame:
    """Last pass: first and last repeated window of each run whose windows part ways."""
    listed = mixed.groupBy("row").agg(F.collect_list(F.struct("digit", "start", "windows")).alias("runs"))

    def cut(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda r: F.struct(
                r["digit"].alias("digit"),
                r["start"].alias("start"),
                F.substring(
                    data, (r["start"] + 1).cast("int"), (r["windows"] + (depth - 1)).cast("int")
                ).alias("bytes"),
            ),
        )

    stretches = (
        texts.join(listed, "row")
        .select("row", F.explode(let(F.col("text").cast("binary"), cut)).alias("run"))
        .select("row", "run.*")
        .repartition("digit")
    )
    last = F.octet_length("bytes") - depth
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(
            (F.col("start") + i).alias("at"),
            F.xxhash64(F.substring("bytes", i + 1, F.lit(depth))).alias("window"),
        ),
    )
    equal = Window.partitionBy("digit", "window").orderBy("row", "at")
    again = (
        stretches.select("row", "digit", "start", F.explode(windows).alias("w"))
        .select("row", "digit", "start", "w.*")
        .withColumn("copy", F.row_number().over(equal))
        .where("copy > 1")
    )
    # A run has fewer windows than a window has bytes, so what they cover has no gap.
    return again.groupBy("row", "start").agg(F.min("at").alias("first"), F.max("at").alias("last")).select(
        "row", F.col("first").alias("start"), (F.col("last") - F.col("first") + 1).alias("windows")
    )


def without_spans(text: bytes, spans: list[dict] | None, depth: int) -> tuple[bytes, int, int]:
    """The bytes outside all repeated windows, the number removed, and of how many runs."""
    if not spans:
        return text, 0, 0
    starts = np.array([s["start"] for s in spans], np.int64)
    ends = starts + np.array([s["windows"] for s in spans], np.int64) + (depth - 1)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    heads = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    starts, ends = starts[heads], ends[np.append(heads[1:], len(ends)) - 1]
    edges = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(text) - len(kept), len(starts)


def remove_repeated_windows(
    docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = DEPTH
) -> DataFrame:
    """``docs`` with ``kept``, each text's bytes without those that occur earlier.

    A byte goes if a string of ``depth`` bytes (more than ``BLOCK``) covers it that also starts
    earlier: in a row with a smaller key, or further ahead in the same text.
    Matches overlap freely but never cross texts. ``n_removed`` bytes go, in
    ``n_spans`` runs. A null text is empty. Rows without a key come before
    all others. Rows with equal keys are ordered by a hash of their text; if
    they are equal in both, they count as one and each gives the same row.
    Columns named like the new ones are replaced, all others pass.
    """
    added = ("kept", "n_removed", "n_spans")
    others = [c for c in docs.columns if c not in (key, text, *added)]
    row = F.struct(F.col(f"`{key}`").alias("key"), F.hash(whole(F.col(f"`{text}`"))).alias("tie"))
    given = docs.select(
        row.alias("row"),
        whole(F.col(f"`{text}`")).alias("text"),
        *(F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)),
    )
    texts = given.select("row", "text")
    runs = keep(_sorted_runs(texts, depth), "suffix-runs", compression="zstd").df
    windows = _repeated_windows(texts, runs.where("not repeated"), depth)
    spans = (
        runs.where("repeated")
        .select("row", "start", "windows")
        .unionByName(windows)
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    )

    def start() -> Callable[..., tuple]:
        return lambda value, found: without_spans(value, found, depth)

    joined = given.join(spans, "row", "left")
    cut = with_text_columns(
        joined, "text", "kept binary, n_removed bigint, n_spans bigint", start, beside=("spans",)
    )
    names = {key: F.col("row.key"), text: F.col("text")}
    names |= {c: F.col(f"other_{i}") for i, c in enumerate(others)}
    return cut.select(*(names[c].alias(c) for c in docs.columns if c not in added), *added)
