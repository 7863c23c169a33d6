"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``size`` smallest distinct hashes among a
text's shingles (runs of ``shingle`` words; a shorter text is one shingle).
Sketches of parts merge into the sketch of the whole, and two sketches estimate
how much their texts resemble or contain each other and how many distinct
shingles they have. Everything is a column expression: no Python runs on the
executors.

A null or wordless text has an empty sketch; two empty sketches resemble each
other fully.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.llm.expressions import let, whole, words

SIZE = 128
SHINGLE = 5


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """Bottom-k sketch of a text: its smallest distinct shingle hashes, ascending."""

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(hashes) - (shingle - 1), F.lit(1))
        )
        return F.when(
            F.size(hashes) > 0,
            F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, shingle))),
        ).otherwise(F.array().cast("array<bigint>"))

    hashes = F.transform(words(text), lambda word: F.xxhash64(word))
    return _smallest(let(hashes, shingles), size)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together, from the parts' sketches."""
    return _smallest(F.concat(a, b), size)


def merge_groups(df: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One merged sketch per group of rows, for texts held in parts.

    Only distinct hashes are shuffled, and each task sends at most ``size`` of
    a group's, so a group with most of the rows is no burden. Groups without
    any hash have an empty sketch.
    """
    smallest = Window.partitionBy(*keys).orderBy("__hash")
    return (
        df.select(*keys, F.explode_outer(column).alias("__hash"))
        .distinct()
        .withColumn("__rank", F.row_number().over(smallest))
        .where(F.col("__rank") <= size + 1)  # a null hash of an empty part ranks first
        .groupBy(*keys)
        .agg(F.slice(F.sort_array(F.collect_list("__hash")), 1, size).alias(column))
    )


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of distinct shingles that both texts have, among those that either has."""
    return let(
        merge(a, b, size),
        lambda union: F.when(F.size(union) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)
        ),
    )


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) / share
    )


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(a, size))
    )


def with_successor(
    df: DataFrame, key: str, columns: list[str], rows_per_range: int = 500, ranges: int = 10_000
) -> tuple[DataFrame, Window]:
    """Rows dealt into ranges of ``key``, each range ending with the row that follows it.

    Returns the rows (``key``, ``columns``, ``range``, ``guest``) and a window
    over which ``lead`` reaches the next row in ascending ``key``; the last row
    is followed by the first. Drop the guests afterwards. Ranges start at keys
    that occur, so a range's successor is known by its key alone, and no task
    holds more than a range. Rows without a key come first.
    """
    named = df.select(F.col(key).alias("key")).where("key is not null")
    total = named.count()
    rows = max(rows_per_range, -(-total // ranges))
    parts = max(1, total // (50 * rows))
    # The id counts the rows of a partition in its lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    firsts = (
        named.repartitionByRange(parts, "key")
        .sortWithinPartitions("key")
        .withColumn("place", place)
        .where(F.col("place") % rows == 0)
    )
    starts = sorted({row["key"] for row in firsts.collect()}) or [0]
    # One literal, however many ranges there are.
    known = F.from_json(F.lit(json.dumps(starts)), f"array<{dict(named.dtypes)['key']}>")
    placed = df.select(key, *columns, _place(F.col(key), known, len(starts)).alias("home"))
    home = F.col("home")
    here = F.struct(home.alias("range"), F.lit(0).alias("guest"))
    before = F.struct(
        F.when(home == 1, len(starts)).otherwise(home - 1).alias("range"), F.lit(1).alias("guest")
    )
    starts_range = F.get(known, home - 1) == F.col(key)
    dealt = placed.select(
        key,
        *columns,
        F.explode(F.when(starts_range, F.array(here, before)).otherwise(F.array(here))).alias("at"),
    ).select(key, *columns, "at.*")
    order = Window.partitionBy("range").orderBy("guest", key, *(F.xxhash64(c) for c in columns))
    return dealt.repartition("range"), order


def _place(key: Column, starts: Column, count: int) -> Column:
    """Number of the range that holds the key, from 1, by binary search in the ascending starts.

    A null key belongs to the first range.
    """
    steps = [F.lit(1 << i) for i in reversed(range(count.bit_length()))]

    def forward(at: Column, step: Column) -> Column:
        # Beyond the last start the comparison is null, and the place stays.
        return F.when(F.get(starts, at + step - 1) <= key, at + step).otherwise(at)

    return F.aggregate(F.array(*steps), F.lit(1), forward)


def edited_fingerprints(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, shingle: int = SHINGLE
) -> DataFrame:
    """Sketches of every text, of an edited form of it, and of the text that follows it.

    The edited text has its last half replaced by as many leading characters
    of the next text in ascending ``key`` (or all, if that is shorter). This
    measures how well fingerprints see a real edit. Columns: ``key``,
    ``text``, ``edited`` and the arrays ``sketch``, ``edited_sketch`` and
    ``next_sketch``. Repeated rows each give a row; an empty table gives none.
    """
    rows, order = with_successor(
        docs.select(F.col(key), whole(text).alias("text")), key, ["text"]
    )
    own = rows.withColumn("sketch", sketch(F.col("text"), size, shingle))
    following = own.select(
        key,
        "guest",
        "text",
        "sketch",
        F.lead("text").over(order).alias("next_text"),
        F.lead("sketch").over(order).alias("next_sketch"),
    ).where("guest = 0")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)
    )
    return following.select(
        key, "text", edited.alias("edited"), "sketch", "next_sketch"
    ).select("*", sketch(F.col("edited"), size, shingle).alias("edited_sketch"))
