"""Quality rules: a linear-chain conditional random field marks each line of a text.

Every line with a word is content or boilerplate. The field scores a line by
its features and by the mark of the line before it; Viterbi decoding finds the
best marks of the whole text together. Texts that fail plain rules (too short,
too repetitive) or whose words lie mostly in boilerplate lines are rejected.

The field is trained on texts labelled good or bad as a whole: each line takes
its text's label. Training maximises the likelihood of the marks with the
forward-backward algorithm; every task adds up the gradient of its own lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelstat.llm.arrow import with_text_columns
from reelstat.session import keep

#: Training reads at most this many labelled texts, chosen by a hash of their key.
TRAINING_TEXTS = 2000
#: Training joins short texts until they have this many lines together.
JOINED_LINES = 100_000
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
FEATURES = ("bias", "symbols", "capitals", "digits", "short", "marks", "repeated", "unfinished")
CONTENT, BOILERPLATE = 0, 1


def _without(line: bytes, characters: bytes) -> int:
    """How many of the line's bytes are among the characters."""
    return len(line) - len(line.translate(None, characters))


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per line, each between 0 and 1."""
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words = line.split()
        size, count = len(line), max(1, len(words))
        upper = _without(line, _UPPER)
        letters = max(1, upper + _without(line, _LOWER))
        rows.append(
            (
                1.0,
                min(1.0, _without(line, SYMBOLS) / count),
                upper / letters,
                _without(line, _DIGITS) / size,
                1.0 if count < 4 else 0.0,
                min(1.0, _without(line, b"!?=_~^{}[]\\") / count),
                1.0 if line in seen else 0.0,
                0.0 if words and words[-1][-1:] in b".!?:\"'" else 1.0,
            )
        )
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class LineField:
    """Weights of the field: ``emission`` per feature and mark, ``transition`` from mark to mark."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely marks of a text's lines together; ties go to content."""
        scores = (features @ self.emission).tolist()
        (cc, cb), (bc, bb) = self.transition.tolist()
        content, boilerplate = scores[0]
        back = []
        for c, b in scores[1:]:
            from_c = content + cc >= boilerplate + bc
            from_b = content + cb >= boilerplate + bb
            back.append((CONTENT if from_c else BOILERPLATE, CONTENT if from_b else BOILERPLATE))
            content, boilerplate = (
                c + (content + cc if from_c else boilerplate + bc),
                b + (content + cb if from_b else boilerplate + bb),
            )
        mark = CONTENT if content >= boilerplate else BOILERPLATE
        marks = [mark]
        for step in reversed(back):
            mark = step[mark]
            marks.append(mark)
        return np.array(marks[::-1])


def messages(steps: np.ndarray) -> np.ndarray:
    """``(1, 1) @ steps[0] @ ... @ steps[t]`` for every t, each scaled to sum 1.

    The chain is cut into about as many stretches as each has steps, and all
    stretches advance side by side: first their products, then the vectors.
    """
    width = isqrt(len(steps)) + 1
    count = -(-len(steps) // width)
    side = np.tile(np.eye(2), (count * width, 1, 1))
    side[: len(steps)] = steps
    side = np.ascontiguousarray(side.reshape(count, width, 2, 2).swapaxes(0, 1))
    product = np.tile(np.eye(2), (count, 1, 1))
    for step in side:
        product = product @ step
        product /= product.sum(axis=(1, 2), keepdims=True)
    state = np.full((count, 1, 2), 0.5)
    for i in range(1, count):
        state[i] = state[i - 1] @ product[i - 1]
        state[i] /= state[i].sum()
    out = np.empty((width, count, 2))
    for t, step in enumerate(side):
        state = state @ step
        state /= state.sum(axis=2, keepdims=True)
        out[t] = state[:, 0]
    return out.swapaxes(0, 1).reshape(-1, 2)[: len(steps)]


#: Features and marks of the lines of several texts, and whether a text starts there.
Lines = tuple[np.ndarray, np.ndarray, np.ndarray]


def gradient(lines: Lines, field: LineField) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the marks' log-likelihood by emission and transition weights."""
    features, marks, starts = lines
    scores = features @ field.emission
    # A step that forgets the mark before it keeps texts apart.
    steps = np.where(starts[:, None, None], 1.0, np.exp(field.transition))
    steps = steps * np.exp(scores - scores.max(axis=1, keepdims=True))[:, None, :]
    ahead, behind = messages(steps), np.ones((len(marks), 2))
    behind[:-1] = messages(steps[:0:-1].swapaxes(1, 2))[::-1]
    expected = ahead * behind
    expected /= expected.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~starts)
    pairs = ahead[inner - 1][:, :, None] * steps[inner] * behind[inner][:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    seen = np.bincount(2 * marks[inner - 1] + marks[inner], minlength=4).reshape(2, 2)
    return features.T @ (np.eye(2)[marks] - expected), seen - pairs.sum(axis=0)


def fit(lines: RDD[Lines], steps: int = 200, rate: float = 0.5) -> LineField:
    """Fit the field by gradient ascent on the mean log-likelihood; only sums leave the tasks."""
    field = LineField(np.zeros((len(FEATURES), 2)), np.zeros((2, 2)))
    total = lines.map(lambda part: len(part[1])).sum()
    if not total:
        return field
    squares = np.full_like(field.emission, 1e-8), np.full_like(field.transition, 1e-8)
    for _ in range(steps):

        def add_up(parts: Iterable[Lines], field: LineField = field) -> Iterator[tuple]:
            found = [gradient(part, field) for part in parts]
            if found:
                yield tuple(map(sum, zip(*found)))

        sums = map(sum, zip(*lines.mapPartitions(add_up).collect()))
        weights = []
        for old, grad, square in zip((field.emission, field.transition), sums, squares):
            grad = grad / total - 0.01 * old
            square += grad**2
            weights.append(old + rate * grad / np.sqrt(square))
        field = LineField(*weights)
    return field


def _joined(rows: Iterable[Row]) -> Iterator[Lines]:
    """Lines of the texts in ``rows`` (good, features), several short texts together."""
    parts: list[Lines] = []
    size = 0
    for good, features in rows:
        found = np.frombuffer(features, "<f4").reshape(-1, len(FEATURES))
        if len(found):
            marks = np.full(len(found), CONTENT if good else BOILERPLATE)
            parts.append((found, marks, np.arange(len(found)) == 0))
            size += len(found)
        if size >= JOINED_LINES:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, size = [], 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    quality: str = "quality", texts: int = TRAINING_TEXTS,
) -> LineField:
    """Train on at most ``texts`` labelled texts, half of them good (1) and half bad (0).

    Which ones depends only on a hash of their key. Their features, a few
    numbers per line, stay in the tasks. Without labels every line counts as content.
    """
    known = labels.select(F.col(key), F.col(quality).cast("int").alias("good")).dropna()
    order = [F.xxhash64(F.col(key).cast("string")), F.col(key)]
    chosen = None
    for good in (0, 1):
        half = known.where(F.col("good") == good).orderBy(*order).limit(texts // 2)
        chosen = half if chosen is None else chosen.union(half)

    def start() -> Callable[[bytes], tuple]:
        return lambda value: (line_features(_lines(value)).astype("<f4").tobytes(),)

    sample = docs.select(key, text).join(F.broadcast(chosen), key)
    rows = with_text_columns(sample, text, "features binary", start).select("good", "features")
    kept = keep(rows, "features")
    lines = kept.df.rdd.mapPartitions(_joined).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit(lines)
    finally:
        lines.unpersist()
        kept.release()


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of three that the text holds twice or more, the first included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, runs, counts = np.unique(
        pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True
    )
    hit = counts[runs] > 1
    marked = np.zeros(len(ids), bool)
    for shift in range(3):
        marked[shift : shift + len(hit)] |= hit
    return int(marked.sum())


VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, content_share double, kept boolean"
)


def judge(text: bytes, field: LineField) -> tuple:
    """The values of ``VERDICT`` for one text."""
    words = text.split()
    lines = _lines(text)
    n_words = len(words)
    repeated = repeated_words(words)
    failed = n_words < MIN_WORDS or repeated > MAX_REPEATED_SHARE * n_words
    share = 0.0
    if n_words:
        marks = field.decode(line_features(lines))
        sizes = np.array([len(line.split()) for line in lines])
        share = float(sizes[marks == CONTENT].sum() / n_words)
    return (
        n_words,
        len(b"".join(words).decode("utf-8", "replace")),
        _without(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        share,
        not failed and share >= MIN_CONTENT_SHARE,
    )


def with_verdict(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``VERDICT``; ``kept`` is the decision.

    A null text counts as empty and is rejected for want of words. Columns of
    the same names are replaced, all others pass. Every row gives one row.
    """
    return with_text_columns(docs, text, VERDICT, lambda: lambda value: judge(value, field))
