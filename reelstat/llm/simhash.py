"""SimHash near-duplicate groups by exact, tiled comparison.

A text's fingerprint has 64 bits: each is the majority of that bit among the
hashes of its word shingles, repeats included. Texts whose fingerprints differ
in at most ``radius`` bits are linked, and linked texts form groups.

Distinct fingerprints are laid into tiles by the number of ones in each quarter
of their bits. Fingerprints within the radius differ by no more than the radius
in these counts, so only tile pairs with close counts are compared, each with
one numpy exclusive-or and bit count over the whole pair. No link is missed and
none is guessed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.arrow import with_text_columns
from reelstat.llm.components import connected_components
from reelstat.session import keep

SEED = 42
QUARTERS = 4
#: A share of a spot's comparisons covers about this many tiles of each neighbouring spot.
SHARE_TILES = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the shingles' XXH64 hashes; 0 without a word.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    count = len(words) - width + 1
    hashes = np.fromiter(
        (
            digest(joined[a:b], SEED)
            for a, b in zip(starts[:count].tolist(), (ends[width - 1 :] - 1).tolist())
        ),
        np.uint64,
        count,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].astype(">u8").view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """Columns ``key`` and ``bits``: the fingerprint as a signed 64-bit integer."""

    def start() -> Callable[[bytes], tuple]:
        return lambda value: (_signed(fingerprint(value, shingle)),)

    return with_text_columns(docs.select(key, text), text, "bits bigint", start).select(
        key, "bits"
    )


def _close_counts(radius: int) -> list[tuple[int, ...]]:
    """Differences in the quarters' counts that the radius allows, one of each opposite pair."""
    steps = product(range(-radius, radius + 1), repeat=QUARTERS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def near_links(distinct: DataFrame, radius: int, tile: int = 2048) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has each fingerprint once, in ``bits``. A tile holds at most
    about ``tile`` of them. From each pair of tiles come only as many links as
    connect what is close in it, not every close pair. The comparisons of a
    common spot are dealt into shares, so no task has to make them all.
    """
    quarter = 64 // QUARTERS
    mask = (1 << quarter) - 1
    counts = [
        F.bit_count(F.shiftrightunsigned("bits", i * quarter).bitwiseAND(F.lit(mask)))
        for i in range(QUARTERS)
    ]
    spot = F.array(*counts)
    laid = distinct.select("bits", spot.alias("spot"))
    sizes = laid.groupBy("spot").agg(F.count("*").alias("members"))
    tiles = (
        laid.join(sizes, "spot")
        .select(
            "bits",
            "spot",
            F.pmod(F.xxhash64("bits"), F.ceil(F.col("members") / tile)).alias("part"),
        )
        .groupBy("spot", "part")
        .agg(F.collect_list("bits").alias("members"))
    )
    tiles = keep(tiles, "tiles").df
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _close_counts(radius))))
    left = tiles.select(
        F.col("spot").alias("from"), F.col("part").alias("from_part"), F.col("members").alias("x"),
        steps.alias("step"),
    ).withColumn("spot", F.zip_with("from", "step", lambda a, b: a + b))
    # At most 17**4 spots exist: 0 to 16 ones in each quarter.
    shares = F.broadcast(
        tiles.groupBy("spot").agg(F.ceil(F.count("*") / F.lit(SHARE_TILES)).alias("shares"))
    )
    share = F.pmod(F.xxhash64("from", "from_part"), "shares")
    every_share = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1))
    right = tiles.join(shares, "spot").select(
        "spot", "part", F.col("members").alias("y"), every_share.alias("share")
    )
    pairs = (
        left.join(shares, "spot")
        .withColumn("share", share)
        .join(right, ["spot", "share"])
        .where("spot != from or part >= from_part")
        .select("x", "y")
    )
    return pairs.mapInArrow(_compare(radius), "a bigint, b bigint").distinct()


def _compare(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                links = _connect(
                    x.values.to_numpy(zero_copy_only=False),
                    y.values.to_numpy(zero_copy_only=False),
                    radius,
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"]
                )

    return run


def _connect(x: np.ndarray, y: np.ndarray, radius: int) -> np.ndarray:
    """Links between close members of two tiles, no more than connect them."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    links = []
    for at in range(0, len(x), 256):
        rows = x[at : at + 256]
        near = np.bitwise_count(rows[:, None] ^ y[None, :]) <= radius
        i, j = np.nonzero(near)
        for a, b in zip(rows[i].tolist(), y[j].tolist()):
            if (ra := root(a)) != (rb := root(b)):
                parent[max(ra, rb)] = min(ra, rb)
                links.append((a, b))
    return np.array(links, np.int64).reshape(-1, 2)


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Columns ``key``, ``bits`` and ``group``: the smallest key among all texts reachable by links.

    Null and wordless texts have fingerprint 0 and are linked like any other.
    Repeated rows each give a row; an empty table gives none.
    """
    prints = keep(fingerprints(docs, key, text, shingle), "fingerprints").df
    distinct = prints.groupBy("bits").agg(F.min(key).alias("first"))
    roots = connected_components(near_links(distinct.select("bits"), radius))
    rooted = keep(
        distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
            "bits", "first", F.coalesce("root", "bits").alias("root")
        ),
        "roots",
    ).df
    groups = rooted.groupBy("root").agg(F.min("first").alias("group"))
    named = rooted.join(groups, "root").select("bits", "group")
    return prints.join(named, "bits").select(key, "bits", "group")


def one_of_each_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest key.

    Rows with equal keys but different texts are judged each by its own text,
    and rows equal in both leave one. A row without a key stays unless its
    group has one with a key.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    named = docs.withColumn("__row", row)
    groups = near_duplicate_groups(named, "__row", text, shingle, radius)
    stays = groups.where(F.col("__row") == F.col("group")).select("__row")
    return named.join(stays, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
