"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor vector, its positives are the most similar rows of the same
label. A hard negative of a positive has another label and a score within a
window below the positive's: similar enough to teach something, and not so
similar that its label is in doubt.

Rows are dealt into blocks. A block holds one sorted list per dimension. An
anchor reads each list from the end that its sign favours, and every row met is
scored exactly, in whole numbers. No unseen row can score more than the sum of
the values last read, each times the anchor's. Reading stops once this
threshold falls strictly below what every window still needs, so ties are
never cut. The best of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import keep

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 30, 90
BLOCK_ROWS = 25_000


@dataclass
class Wanted:
    """The ``count`` best rows with ``low <= 100 * score <= high``."""

    low: float
    high: float
    count: int


class SortedLists:
    """A block of rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(
        self, anchor: np.ndarray, fits: np.ndarray, wanted: list[Wanted], step: int = 32
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best rows for each window, by falling score and then by id.

        ``fits`` tells which rows may be returned.
        """
        n = len(self.ids)
        dims = np.flatnonzero(anchor)
        signs = anchor[dims]
        scores = np.zeros(n, np.int64)
        seen = np.zeros(n, bool)
        depth = 0
        while depth < n and not seen.all():
            until = min(n, depth + step) if len(dims) else n
            # Lists are read from the top where the anchor is positive, else from the bottom.
            up = self.order[n - until : n - depth, dims[signs > 0]]
            down = self.order[depth:until, dims[signs < 0]]
            fresh = np.zeros(n, bool)
            fresh[up.ravel()] = fresh[down.ravel()] = True
            if not len(dims):
                fresh[:] = True
            rows = np.flatnonzero(fresh & ~seen)
            scores[rows] = self.vectors[rows] @ anchor
            seen[rows] = True
            last = np.where(signs > 0, self.values[n - until, dims], self.values[until - 1, dims])
            threshold = 100 * int(last @ signs)
            depth, step = until, 2 * step
            if all(threshold < self._needed(scores, seen & fits, w) for w in wanted):
                break
        return [self._first(scores, seen & fits, w) for w in wanted]

    @staticmethod
    def _inside(scores: np.ndarray, rows: np.ndarray, wanted: Wanted) -> np.ndarray:
        return np.flatnonzero(rows & (100 * scores >= wanted.low) & (100 * scores <= wanted.high))

    def _needed(self, scores: np.ndarray, rows: np.ndarray, wanted: Wanted) -> float:
        """What an unseen row would have to reach (times 100) to matter for this window."""
        if wanted.low > wanted.high:
            return float("inf")
        found = scores[self._inside(scores, rows, wanted)]
        if len(found) < wanted.count:
            return wanted.low
        return 100 * int(np.partition(found, len(found) - wanted.count)[len(found) - wanted.count])

    def _first(self, scores: np.ndarray, rows: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
        inside = self._inside(scores, rows, wanted)
        # Rows are in order of id, so a stable sort leaves ties by id.
        chosen = inside[np.argsort(-scores[inside], kind="stable")[: wanted.count]]
        return self.ids[chosen], scores[chosen]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _search(
    rows: DataFrame, anchors: DataFrame, blocks: int, windows: Callable[[list[int] | None], list[Wanted]],
    same_label: bool,
) -> DataFrame:
    """Best rows of each block for every anchor and window: ``anchor``, ``window``, ``id``, ``score``.

    A task holds one block and reads the anchors after it, batch by batch.
    """
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    dealt = rows.select(block.alias("block"), F.lit(0).alias("asks"), "*", F.lit(None).cast("array<bigint>").alias("scores"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                            F.lit(1).alias("asks"), "id", "label", "vector", "scores")
    together = dealt.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, lists = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if number != keys[a] // 2:
                    number, held, lists = keys[a] // 2, [], None
                if keys[a] % 2 == 0:
                    held.append(part)
                    continue
                if held:
                    columns = [[p.column(c) for p in held] for c in ("id", "label", "vector")]
                    matrices = [_matrix(v) for v in columns[2]]
                    width = max(m.shape[1] for m in matrices)
                    lists = SortedLists(*(np.concatenate([c.to_numpy() for c in cs]) for cs in columns[:2]),
                                        np.concatenate([_widened(m, width) for m in matrices]))
                    held = []
                if lists is not None:
                    yield answer(part, lists)

    def answer(asked: pa.RecordBatch, lists: SortedLists) -> pa.RecordBatch:
        out: list[list] = [[], [], [], []]
        width = lists.vectors.shape[1]
        vectors = _matrix(asked.column("vector"))
        vectors = _widened(vectors, max(width, vectors.shape[1]))[:, :width]
        for anchor, label, vector, given in zip(
            asked.column("id").to_pylist(), asked.column("label").to_pylist(), vectors, asked.column("scores").to_pylist()
        ):
            fits = (lists.labels == label) & (lists.ids != anchor) if same_label else lists.labels != label
            for at, (ids, scores) in enumerate(lists.best(vector, fits, windows(given))):
                for column, values in zip(out, ([anchor] * len(ids), [at] * len(ids), ids, scores)):
                    column.extend(values)
        arrays = [pa.array(values, kind) for values, kind in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
        return pa.RecordBatch.from_arrays(arrays, names=["anchor", "window", "id", "score"])

    return together.mapInArrow(run, "anchor bigint, window int, id bigint, score bigint")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows of all blocks for each anchor and window, with their ``rank``."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """The vector in whole numbers: ``floor(scale * x)`` of each component."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives for each positive of each row that ``anchors`` selects.

    A score is the inner product of two vectors in whole numbers, and must fit
    in 64 bits. Higher scores come first, then smaller keys. An anchor's
    ``positives`` are its best other rows of the same label. For each, the first ``negatives`` rows of other
    labels are returned with ``lowest * positive_score <= 100 * negative_score
    <= highest * positive_score``. Columns: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without key, label or vector take no part, nor do those with a null
    or non-finite component. Of rows with equal keys one counts, that with the
    smallest label and then vector. Shorter vectors are taken to end in zeros.
    """
    infinite = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )
    usable = vectors.where(
        F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~infinite
    ).select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        whole_vector(F.col(vector)).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    rows = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("id", "r.*")
    rows = keep(rows, "vectors").df
    blocks = max(1, -(-rows.count() // block_rows))
    asking = rows.where("asks").drop("asks")
    rows = rows.drop("asks")

    everything = Wanted(float("-inf"), float("inf"), positives)
    first = asking.withColumn("scores", F.lit(None).cast("array<bigint>"))
    best = _ranked(_search(rows, first, blocks, lambda _: [everything], same_label=True), positives)
    best = keep(best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best")),
                "positives").df

    def near(scores: list[int] | None) -> list[Wanted]:
        return [Wanted(lowest * s, highest * s, negatives) for s in scores or ()]

    second = asking.join(best, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", F.col("best.score").alias("scores")
    )
    found = _ranked(_search(rows, second, blocks, near, same_label=False), negatives)
    positive = F.element_at("best", F.col("window") + 1)
    return found.join(best, "anchor").select(
        F.col("anchor").alias("anchor_id"), positive["id"].alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
