"""Grouping spelling variants by blocked Gram matrices.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Their letter counts then have a squared distance of at most
two. Words are laid into blocks by length and by how many letters of a few
groups they have; near words lie in the same or in adjacent blocks. For each
pair of such blocks one matrix product of the letter counts gives all squared
distances at once, and only pairs within two are compared letter by letter.
No near pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import keep

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_TIMES = 3
#: Letters counted for the blocks; all other characters form one more group.
LETTER_GROUPS = ("eiu", "aoy", "nrl", "tsd")
#: Words in one tile of a block.
TILE = 2048
_COLUMNS = 64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_lower(word: Column) -> Column:
    """The word with A-Z, and nothing else, in lower case."""
    return F.when(word == F.lower(word), word).otherwise(F.translate(word, _UPPER, _UPPER.lower()))


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``word``) for each run of Latin letters in each whole text, A-Z in lower case."""
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)))
    return docs.select(key, runs.alias("word")).withColumn("word", plain_lower(F.col("word")))


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return at < len(a) and a[at + 1 :] == b[at + 1 :]
    return a[at:] == b[at + 1 :]


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each character; characters may share a column."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % _COLUMNS
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * _COLUMNS + codes, minlength=len(words) * _COLUMNS)
    return counts.reshape(len(words), _COLUMNS).astype(np.float32)


def near_pairs(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Positions of all near pairs between two blocks, from their Gram matrix."""
    x, y = letter_counts(left), letter_counts(right)
    apart = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    return [
        (i, j) for i, j in zip(*(side.tolist() for side in np.nonzero(apart <= 2))) if one_edit(left[i], right[j])
    ]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each pair of tiles, both ways round."""
    for batch in batches:
        for same, x, y in zip(*(batch.column(c) for c in ("same", "x", "y"))):
            (left, left_n), (right, right_n) = (
                (side.values.field("word").to_pylist(), side.values.field("n").to_numpy()) for side in (x, y)
            )
            pairs = np.array(near_pairs(left, right), np.int64).reshape(-1, 2)
            if same.as_py():
                pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            i, j = pairs[:, 0], pairs[:, 1]
            words = pa.array([left[k] for k in i] + [right[k] for k in j], pa.string())
            near = pa.array([right[k] for k in j] + [left[k] for k in i], pa.string())
            yield pa.RecordBatch.from_arrays(
                [words, near, pa.array(np.append(right_n[j], left_n[i]))], names=["word", "near", "near_n"]
            )


def _adjacent_blocks() -> list[tuple[int, ...]]:
    """Steps between the blocks of near words, one of each opposite pair.

    One edit takes away at most one letter and adds at most one.
    """
    steps = product((-1, 0, 1), repeat=len(LETTER_GROUPS) + 1)
    return [
        s for s in steps if s.count(1) <= 1 and s.count(-1) <= 1 and s >= (0,) * len(s)
    ]


def near_words(words: DataFrame) -> DataFrame:
    """All near pairs among distinct words (``word``, ``n``), each both ways: ``word``, ``near``, ``near_n``.

    Work grows with the square of a block's words; each pair of tiles is
    dealt on its own, so a large block is spread over many tasks.
    """
    held = [F.char_length(F.regexp_replace("word", f"[^{group}]", "")) for group in LETTER_GROUPS]
    other = F.char_length(F.regexp_replace("word", f"[{''.join(LETTER_GROUPS)}]", ""))
    laid = words.select("word", "n", F.array(*held, other).alias("block"))
    sizes = laid.groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiles = (
        laid.join(sizes, "block")
        .groupBy("block", F.pmod(F.xxhash64("word"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list(F.struct("word", "n")).alias("members"))
    )
    tiles = keep(tiles, "word-tiles").df
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _adjacent_blocks())))
    counts = tiles.groupBy("block").agg(F.max("tile").alias("last"))
    pairs = (
        tiles.select(
            F.col("block").alias("from"), F.col("tile").alias("from_tile"), F.col("members").alias("x"),
            steps.alias("step"),
        )
        .withColumn("block", F.zip_with("from", "step", lambda a, b: a + b))
        .join(counts, "block")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), "last")))
        .where("block != from or tile >= from_tile")
        .join(tiles, ["block", "tile"])
        .select((F.expr("block = from and tile = from_tile")).alias("same"), "x", F.col("members").alias("y"))
    )
    return pairs.mapInArrow(_compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each word with a form: the end of its chain of forms.

    Every round doubles the number of steps taken. A form is at least twice as
    frequent as its word, so chains are short.
    """
    current = keep(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = current.df.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = current.df.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        step = keep(step, "forms")
        current.release()
        current = step
        if not current.df.where("moved").take(1):
            return current.df.drop("moved")


def spelling_variants(
    occurrences: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES
) -> DataFrame:
    """Every word of at least ``min_length`` characters that occurs ``min_times`` times, with its usual spelling.

    ``occurrences`` has one row per occurrence. ``form`` is the most frequent
    near word (of equal ones the first in code-point order) if it occurs at
    least twice as often, else null; ``root`` follows forms to the last, and
    is the word itself without one. ``n``, ``n_near`` and ``form_n`` are
    the word's occurrences, its near words, and the form's occurrences. Null
    words are ignored; a table without words gives no rows.
    """
    words = (
        occurrences.select(F.col(word).alias("word"))
        .where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_times)
    )
    words = keep(words, "words").df
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.fewer")).alias("near_n"))
    )
    usual = F.col("near_n") >= 2 * F.col("n")
    found = keep(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "variants",
    ).df
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
