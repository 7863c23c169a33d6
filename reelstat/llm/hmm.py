"""A hidden Markov language model with exact sequence likelihoods.

Latent states follow each other in a Markov chain, and each emits a symbol: one
of the most frequent words, or the class of a rarer word (by its last bytes).
Within its class a word has its smoothed relative frequency, so the model gives
every text a probability, unseen words included. Baum-Welch training adds up
expected counts over all partitions of the training texts in every round, and
the scaled forward recursion computes a whole text's likelihood.

Words are runs of anything but white space, with A-Z in lower case. Each text
ends with one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.session import keep

STATES = 8
ROUNDS = 5
#: Words that are symbols of their own, classes for all others, and frequent words whose
#: counts every task holds. All three bound the model, whatever the size of the corpus.
OWN_SYMBOLS = 4000
CLASSES = 256
HELD_WORDS = 65_536
#: Training works on stretches of this many tokens side by side; what it learns does not depend on it.
STRETCH = 4096
#: As many stretches go side by side as hold about this many tokens together.
GROUP = 1 << 19
END = b"\n"


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' tokens in one array, text after text, and how many each text has."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    words = pieces.flatten().view(pa.binary())
    # White space at either end of a text leaves an empty piece.
    real = np.flatnonzero(pc.binary_length(words).to_numpy(zero_copy_only=False))
    owner = pc.list_parent_indices(pieces).to_numpy()[real]
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    order = np.full(sizes.sum(), len(words))
    order[np.arange(len(real)) + owner] = real
    return pa.concat_arrays([words, pa.array([END])]).take(pa.array(order)), sizes


def word_class(word: bytes) -> int:
    """Class of a word that is no symbol of its own."""
    return crc32(word[-2:]) % CLASSES


def word_classes(words: pa.Array) -> np.ndarray:
    """Classes of many words, each distinct ending worked out once."""
    endings = pc.binary_slice(words, -2).dictionary_encode()
    classes = np.array([word_class(ending) for ending in endings.dictionary.to_pylist()], np.int64)
    return classes[endings.indices.to_numpy()]


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """Columns ``word`` (bytes) and ``times`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = tokens(batch.column(0))[0].value_counts()
            yield pa.RecordBatch.from_arrays(counted.flatten(), names=["word", "times"])

    part = texts.select(F.col(text).cast("binary").alias("text"))
    counted = part.mapInArrow(run, "word binary, times bigint")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """Counts of frequent words, symbols, and class totals."""

    times: dict[bytes, int]
    symbol: dict[bytes, int]
    class_tokens: list[int]
    class_words: list[int]

    @property
    def symbols(self) -> int:
        return len(self.symbol) + CLASSES


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words and class totals of all counts.

    Frequent are all words above the least count that at most ``HELD_WORDS``
    words reach, in steps of about a tenth. So only these words leave the
    tasks, however many tasks there are.
    """
    level = F.floor(F.log2("times") * 8).cast("int")
    room, least = HELD_WORDS, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    frequent = counts.where(level >= least).collect() if least is not None else []
    frequent.sort(key=lambda row: (-row.times, bytes(row.word)))
    times = {bytes(row.word): row.times for row in frequent}
    symbol = {word: CLASSES + i for i, word in enumerate(list(times)[:OWN_SYMBOLS])}
    kind = F.pmod(F.crc32(F.expr("right_bytes")), F.lit(CLASSES))
    totals = (
        counts.withColumn("right_bytes", F.expr("substring(word, greatest(length(word) - 1, 1), 2)"))
        .groupBy(kind.alias("kind"))
        .agg(F.sum("times").alias("times"), F.count("*").alias("words"))
        .collect()
    )
    class_tokens, class_words = [0] * CLASSES, [0] * CLASSES
    for row in totals:
        class_tokens[row.kind], class_words[row.kind] = row.times, row.words
    for word in symbol:
        class_tokens[word_class(word)] -= times[word]
        class_words[word_class(word)] -= 1
    return Vocabulary(times, symbol, class_tokens, class_words)


def encoded(texts: DataFrame, text: str, words: Vocabulary) -> DataFrame:
    """``texts`` without ``text`` but with its symbols and what the frequent words tell.

    ``known`` and ``log_times`` (sum of log10 of each count plus one) cover
    the frequent words, ``own_log_times`` those that are their own symbols,
    ``class_log`` the classes' totals, and ``rare`` lists all other words.
    """
    frequent = pa.array(list(words.times), pa.binary())
    kinds = word_classes(frequent)
    symbol = np.array([words.symbol.get(w, kind) for w, kind in zip(words.times, kinds.tolist())], np.int64)
    log_times = np.log10(np.array(list(words.times.values()), np.float64) + 1)
    class_log = np.log10(np.add(words.class_tokens, words.class_words) + 1.0)
    own = symbol >= CLASSES
    # What each frequent word adds to the four sums.
    facts = np.stack([np.ones(len(own)), log_times, log_times * own, class_log[kinds] * ~own])
    shared = texts.sparkSession.sparkContext.broadcast((frequent, symbol, facts, class_log))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, symbol, facts, class_log = shared.value
        for batch in batches:
            if not len(batch):
                continue
            found, sizes = tokens(batch.column(batch.num_columns - 1))
            ends = np.cumsum(sizes)
            starts = ends - sizes
            place = pc.index_in(found, frequent).fill_null(-1).to_numpy()
            held, rare = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
            others = found.take(pa.array(rare))
            symbols = np.empty(len(place), "<u2")
            symbols[held], symbols[rare] = symbol[place[held]], word_classes(others)
            sums = []
            for k, fact in enumerate(facts):
                line = np.zeros(len(place))
                line[held] = fact[place[held]]
                if k == 3:
                    line[rare] = class_log[symbols[rare]]
                sums.append(np.add.reduceat(line, starts))
            data = symbols.tobytes()
            made = [
                pa.array([data[2 * a : 2 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                pa.array(sizes, pa.int64()),
                pa.array(sums[0].astype(np.int64)),
                *map(pa.array, sums[1:]),
                pa.ListArray.from_arrays(np.searchsorted(rare, np.append(starts, ends[-1])).astype(np.int32), others),
            ]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + made, names=names)

    added = T.StructType.fromDDL(
        "symbols binary, n_tokens bigint, known bigint, log_times double, "
        "own_log_times double, class_log double, rare array<binary>"
    )
    passed = texts.drop(text)
    schema = T.StructType(passed.schema.fields + added.fields)
    names = schema.fieldNames()
    return texts.select(*passed.columns, F.col(text).cast("binary")).mapInArrow(run, schema)


@dataclass
class Model:
    """First-state, transition and emission probabilities (emission: symbol by state)."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def initial(symbols: int, seed: int = 0) -> Model:
        """States that mostly stay, with emissions uneven enough to grow apart."""
        draw = np.random.default_rng(seed)
        move = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(move, 0.9)
        emit = draw.dirichlet(np.full(symbols, 2.0), STATES).T
        return Model(np.full(STATES, 1 / STATES), move, emit)


def _side_by_side(rows: list[np.ndarray]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Order by length, live rows per step, and all symbols step after step."""
    order = sorted(range(len(rows)), key=lambda i: -len(rows[i]))
    lengths = np.array([len(rows[i]) for i in order])
    step = np.concatenate([np.arange(n) for n in lengths])
    flat = np.concatenate([rows[i] for i in order])
    return order, np.bincount(step), flat[np.argsort(step, kind="stable")]


def forward(rows: list[np.ndarray], model: Model) -> np.ndarray:
    """Exact log10 likelihood of each symbol sequence, by the scaled forward recursion."""
    order, alive, flat = _side_by_side(rows)
    total = np.zeros(len(rows))
    at, state = 0, None
    for n in alive.tolist():
        ahead = model.first if state is None else state[:n] @ model.move
        state = ahead * model.emit[flat[at : at + n]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
        at += n
    out = np.empty(len(rows))
    out[order] = total
    return out


def transfers(rows: list[np.ndarray], model: Model) -> np.ndarray:
    """What each stretch of symbols makes of the states before it: one matrix each, up to a factor.

    Applied to the probabilities of the first symbol's state, it gives those of
    the last symbol's state together with all symbols.
    """
    order, alive, flat = _side_by_side(rows)
    # Rows of text come last, so that each step runs through memory in order.
    emit, move = np.ascontiguousarray(model.emit.T), np.ascontiguousarray(model.move.T)
    state = np.repeat(np.eye(STATES)[:, :, None], len(rows), axis=2)
    out = np.empty((len(rows), STATES, STATES))
    at = 0
    for step, n in enumerate([*alive.tolist(), 0]):
        live = state.shape[2]
        if n < live:
            out[order[n:live]] = state[:, :, n:].transpose(2, 1, 0)
            state = state[:, :, :n].copy()
        if not n:
            break
        if step:
            state = (move @ state.reshape(STATES, -1)).reshape(state.shape)
        state *= emit[:, None, flat[at : at + n]]
        if step % 8 == 7:
            state /= state.max(axis=(0, 1))
        at += n
    return out


def expected_counts(
    rows: list[np.ndarray], model: Model, enter: np.ndarray | None = None, leave: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: each row's first state, and expected moves and emissions over all rows.

    For stretches of longer texts, ``enter`` has the first state's probabilities
    given all symbols before, and ``leave`` how likely each last state makes
    all symbols behind.
    """
    order, alive, flat = _side_by_side(rows)
    ends = np.cumsum(alive)
    # One line per state, so that each step runs through memory in order.
    likely = np.take(np.ascontiguousarray(model.emit.T), flat, axis=1)
    move = np.ascontiguousarray(model.move.T)
    ahead = np.empty_like(likely)
    scales = np.empty(len(flat))
    state = None
    for n, end in zip(alive.tolist(), ends.tolist()):
        here = slice(end - n, end)
        if state is None:
            expected = model.first[:, None] if enter is None else enter[order].T
        else:
            expected = move @ state[:, :n]
        state = expected * likely[:, here]
        scale = state.sum(axis=0)
        state /= scale
        ahead[:, here], scales[here] = state, scale
    likely /= scales
    behind = np.ones((STATES, len(rows))) if leave is None else np.ascontiguousarray(leave[order].T)
    moves = np.zeros((STATES, STATES))
    for t in range(len(alive) - 1, 0, -1):
        n, here = alive[t], slice(ends[t] - alive[t], ends[t])
        later = likely[:, here] * behind[:, :n]
        before = slice(ends[t - 1] - alive[t - 1], ends[t - 1] - alive[t - 1] + n)
        moves += ahead[:, before] @ later.T
        ahead[:, here] *= behind[:, :n]
        behind[:, :n] = model.move @ later
    ahead[:, : len(rows)] *= behind
    emits = np.stack([np.bincount(flat, line, len(model.emit)) for line in ahead], axis=1)
    first = np.empty((len(rows), STATES))
    first[order] = ahead[:, : len(rows)].T
    return first, moves * model.move, emits


def _groups(lengths: np.ndarray, most: int) -> list[np.ndarray]:
    """Places of all rows, those of like length together, in groups of about ``most`` tokens."""
    by_length = np.argsort(lengths)
    filled = np.cumsum(lengths[by_length]) // most
    return [group for group in np.split(by_length, np.flatnonzero(np.diff(filled)) + 1) if len(group)]


def text_counts(texts: list[np.ndarray], model: Model, stretch: int = STRETCH, group: int = GROUP) -> np.ndarray:
    """Expected counts over whole texts: a line of first states, then moves, then emissions.

    Long texts are worked on in stretches, about ``group`` tokens at a time, so
    memory stays bounded. Each stretch gets what the text before and behind it
    says about its states, and the moves between stretches count too.
    """
    rows = [text[i : i + stretch] for text in texts for i in range(0, len(text), stretch)]
    ends = np.cumsum([-(-len(text) // stretch) for text in texts]).tolist()
    opens = np.zeros(len(rows), bool)
    opens[[0, *ends[:-1]]] = True
    enter = np.tile(model.first, (len(rows), 1))
    leave = np.ones((len(rows), STATES))
    before = np.zeros((len(rows), STATES))
    # Stretches of like length go side by side.
    lengths = np.array([len(row) for row in rows])
    part = np.flatnonzero(~opens | ~np.append(opens[1:], True))
    matrix = np.empty((len(part), STATES, STATES))
    for here in _groups(lengths[part], group):
        matrix[here] = transfers([rows[r] for r in part[here]], model)
    inner = [(i, r) for i, r in enumerate(part.tolist()) if not opens[r]]
    for i, r in inner:
        state = enter[r - 1] @ matrix[i - 1]
        before[r] = state / state.sum()
        enter[r] = before[r] @ model.move
    for i, r in reversed(inner):
        message = model.move @ (matrix[i] @ leave[r])
        leave[r - 1] = message / (before[r] @ message)
    total = np.zeros((1 + STATES + len(model.emit), STATES))
    for here in _groups(lengths, group):
        first, moves, emits = expected_counts([rows[r] for r in here], model, enter[here], leave[here])
        moves += before[here].T @ (first / enter[here]) * model.move
        total += np.vstack([first[opens[here]].sum(axis=0)[None], moves, emits])
    return total


def train(sequences: DataFrame, symbols: int, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all whole sequences (column ``symbols``); each task adds up its own counts first."""
    model = Model.initial(symbols)
    context = sequences.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            given = shared.value
            total = np.zeros((1 + STATES + symbols, STATES))
            for batch in batches:
                if len(batch):
                    texts = [np.frombuffer(value.as_py(), "<u2") for value in batch.column(0)]
                    total += text_counts(texts, given)
            used = np.flatnonzero(total.any(axis=1))
            arrays = [pa.array(used)] + [pa.array(total[used, k]) for k in range(STATES)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

        names = ["line", *(f"s{k}" for k in range(STATES))]
        schema = "line bigint, " + ", ".join(f"{name} double" for name in names[1:])
        sums = (
            sequences.select("symbols")
            .mapInArrow(run, schema)
            .groupBy("line")
            .agg(*(F.sum(name).alias(name) for name in names[1:]))
            .collect()
        )
        total = np.zeros((1 + STATES + symbols, STATES))
        for row in sums:
            total[row.line] = row[1:]
        total += 0.1
        first, moves, emits = total[0], total[1 : 1 + STATES], total[1 + STATES :]
        model = Model(
            first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0)
        )
        shared.unpersist()
    return model


def score(
    docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text", rounds: int = ROUNDS
) -> DataFrame:
    """Log10 probabilities of all texts, learned from those where ``held_out`` is false.

    Columns: ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (independent words
    with add-one smoothing) and ``score`` (the model). A null text is empty and
    has only the end token. Repeated rows each give a row. Without training
    texts every word is unseen.
    """
    docs = docs.select(key, F.col(held_out).alias("held_out"), text)
    counts = keep(word_counts(docs.where("not held_out"), text), "words").df
    words = vocabulary(counts)
    n, v = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    rows = encoded(docs, text, words).withColumn("row", F.monotonically_increasing_id())
    rows = keep(rows, "symbols", compression="zstd").df
    model = train(rows.where("not held_out"), words.symbols, rounds)
    # Words that not every task holds meet their counts by a join.
    held = F.broadcast(
        docs.sparkSession.createDataFrame([(bytearray(w),) for w in words.times], "word binary")
    )
    looked_up = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(counts.join(held, "word", "left_anti"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("times") + 1)).alias("more_log"))
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [np.frombuffer(v.as_py(), "<u2") for v in batch.column("symbols")]
            found = forward(sequences, shared.value) if sequences else np.zeros(0)
            names = batch.schema.names[:-1] + ["sequence_log"]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(found, pa.float64())], names=names
            )

    scored = rows.select(
        key, "held_out", "n_tokens", "known", "log_times", "own_log_times", "class_log", "row", "symbols"
    )
    fields = ", ".join(f"`{name}` {kind}" for name, kind in scored.dtypes[:-1])
    more, more_log = (F.coalesce(c, F.lit(0)) for c in ("more", "more_log"))
    return (
        scored.mapInArrow(likelihood, f"{fields}, sequence_log double")
        .join(looked_up, "row", "left")
        .select(
            key,
            "held_out",
            "n_tokens",
            (F.col("known") + more).alias("n_known"),
            F.lit(n).cast("bigint").alias("train_tokens"),
            (F.col("log_times") + more_log - F.col("n_tokens") * log10(n + v + 1)).alias("base_score"),
            (
                F.col("sequence_log")
                + F.col("log_times")
                + more_log
                - F.col("own_log_times")
                - F.col("class_log")
            ).alias("score"),
        )
    )
