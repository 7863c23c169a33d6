"""A uniform shuffle into shards of exact size.

Rows are dealt into parts by a hash of their key. How many rows each part sends
to each shard is drawn from the multivariate hypergeometric distribution: this
is the matrix that a uniformly random permutation of all rows would show. Each
part is then permuted and cut by its row of the matrix, the rows are exchanged,
and each shard is permuted again. No task ever sees more than one part, or one
stretch of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: numpy draws exactly from populations below this size only.
_LARGE = 10**9


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are among the ``good`` ones, for populations of any size.

    The odds of neighbouring numbers are simple fractions. They are added up
    from ten deviations below the mean to ten above; what lies outside is far
    less likely than the smallest random number.
    """
    total = good + bad
    mean = taken * good / total
    spread = 10 * (mean * (bad / total) * ((total - taken) / max(1, total - 1))) ** 0.5 + 10
    first = max(0, taken - bad, int(mean - spread))
    last = min(good, taken, int(mean + spread) + 1)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1))
    odds = np.append(0.0, np.cumsum(steps))
    reached = np.cumsum(np.exp(odds - odds.max()))
    return first + int(np.searchsorted(reached, draw.random() * reached[-1], side="right"))


def communication_matrix(parts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; shard sizes differ by at most one."""
    total = sum(parts)
    room = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)
    return _dealt_parts(np.random.default_rng(seed), parts, room)


def _dealt_parts(draw: np.random.Generator, parts: list[int], room: np.ndarray) -> np.ndarray:
    """The matrix of parts that together fill ``room``. Large ones are first divided into halves."""
    if len(parts) > 1 and sum(parts) >= _LARGE:
        half = len(parts) // 2
        ahead, rest = sum(parts[:half]), sum(parts)
        first = np.zeros_like(room)
        for shard, rows in enumerate(room.tolist()):
            rest -= rows
            first[shard] = hypergeometric(draw, rows, rest, ahead) if rest else ahead
            ahead -= int(first[shard])
        return np.concatenate([_dealt_parts(draw, parts[:half], first), _dealt_parts(draw, parts[half:], room - first)])
    if len(parts) == 1:
        return room[None]
    matrix = np.zeros((len(parts), len(room)), np.int64)
    for part, rows in enumerate(parts):
        matrix[part] = draw.multivariate_hypergeometric(room, rows, method="marginals")
        room = room - matrix[part]
    return matrix


def _draw(key: str, seed: int, purpose: str) -> Column:
    return F.xxhash64(F.lit(f"{purpose}{seed}"), F.col(key))


def shuffle_into_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", seed: int = 0, rows_per_part: int = 2_000,
    parts: int = 20_000,
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    The result depends on the keys and the seed, not on how the input is
    partitioned, so a task that runs again deals its rows as before. Rows
    without a key, or with equal ones, count and are dealt like any other.
    Columns named ``shard`` and ``slot`` are replaced. There are at most
    ``parts`` parts, which bounds the matrix held by the driver.
    """
    spark = docs.sparkSession
    n = docs.count()
    count = max(1, min(parts, n // rows_per_part))
    part = F.pmod(_draw(key, seed, "part"), F.lit(count)).cast("int")
    held = dict(docs.groupBy(part.alias("part")).count().collect())
    matrix = communication_matrix([held.get(i, 0) for i in range(count)], shards, seed)
    cuts = spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(matrix.cumsum(axis=1))],
        "__part int, __cuts array<bigint>",
    )

    def dealt(rows: DataFrame) -> DataFrame:
        permuted = Window.partitionBy("__part").orderBy(_draw(key, seed, "deal"), key)
        return (
            rows.withColumn("__part", part)
            .withColumn("__place", F.row_number().over(permuted))
            .join(cuts, "__part")
            .withColumn("shard", F.size(F.filter("__cuts", lambda cut: cut < F.col("__place"))))
            .withColumn("__stretch", F.pmod(_draw(key, seed, "stretch"), F.lit(stretches)).cast("int"))
            .drop("__part", "__place", "__cuts")
        )

    stretches = max(1, count // shards)
    sizes = dealt(docs.select(key)).groupBy("shard", "__stretch").count()
    ahead = Window.partitionBy("shard").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        "shard", "__stretch", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("__before")
    )
    again = Window.partitionBy("shard", "__stretch").orderBy(_draw(key, seed, "slot"), key)
    return (
        dealt(docs.drop("shard", "slot"))
        .withColumn("slot", F.row_number().over(again))
        .join(before, ["shard", "__stretch"])
        .select(
            *(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")),
            "shard",
            (F.col("slot") - 1 + F.col("__before")).alias("slot"),
        )
    )
