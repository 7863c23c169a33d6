"""Substring deduplication by content-defined chunks.

A gear hash rolls over a text's bytes. A chunk starts at a word whose hash is
the smallest among the words around it, so chunk borders depend only on nearby
text: inserting words moves the chunks behind them but does not change them.
Common phrases fill whole chunks in many texts, so single chunks prove nothing.
Chunks are compared in runs that follow each other in one text and hold enough
words together. A run with the same digest elsewhere is a copied passage: the
text with the smallest key keeps it, and all others lose it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.arrow import with_text_columns
from reelstat.session import keep

#: A chunk starts at the smallest hash among this many words on either side.
REACH = 3
#: A repeated passage is removed if its chunks, in a row in both places, hold this many words.
MIN_WORDS = 16
#: No task gets more than about one in this many copies, however common a passage is.
SHARES = 10_000
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling gear hash after each byte, over the last 16 bytes.

    Equals ``h = 2 * h + gear[byte]`` with the terms older than 16 bytes left
    out; each pass doubles the number of bytes summed.
    """
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        longer = rolled.copy()
        longer[width:] += rolled[:-width] << np.uint32(width)
        rolled = longer
    return rolled


def chunk_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where chunks start, and how many words each has.

    Characters of scripts written without blanks count as words.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = data >= 0xE0
    starts[1:] |= blank[:-1] & ~blank[1:]
    starts[0] = True
    words = np.flatnonzero(starts)
    before = gear_hashes(data)[np.maximum(words - 1, 0)].astype(np.int64)
    smallest = np.ones(len(words), bool)
    for shift in range(1, REACH + 1):
        smallest[shift:] &= before[shift:] < before[:-shift]
        smallest[:-shift] &= before[:-shift] <= before[shift:]
    smallest[0] = True
    first = np.flatnonzero(smallest)
    count = np.diff(np.append(first, len(words)))
    count[0] -= blank[0]
    return words[first], count


def chunk_runs(text: bytes, min_words: int) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
    """Edges (one more than chunks) and word counts of a text's chunks, and their runs.

    A run is first chunk, end and signed 64-bit digest. Runs are the shortest
    with ``min_words`` words from each chunk on and up to each chunk: together
    they cover every longer stretch of chunks to its ends.
    """
    starts, words = chunk_starts(text)
    edges = [*starts.tolist(), len(text)]
    digest = xxhash.xxh3_64_intdigest
    each = np.array([digest(text[a:b].strip()) for a, b in zip(edges, edges[1:])], np.uint64).tobytes()
    before = np.append(0, np.cumsum(words))
    size = len(before)
    ends = np.searchsorted(before, before[:-1] + min_words)
    firsts = np.searchsorted(before, before[1:] - min_words, "right") - 1
    onward = (np.arange(size - 1) * size + ends)[ends < size]
    back = (firsts * size + np.arange(1, size))[firsts >= 0]
    pairs = [divmod(pair, size) for pair in np.unique(np.append(onward, back)).tolist()]
    digests = np.array([digest(each[8 * i : 8 * j]) for i, j in pairs], np.uint64).view(np.int64)
    return edges, words.tolist(), [(i, j, d) for (i, j), d in zip(pairs, digests.tolist())]


def cut_repeats(text: bytes, seen: dict[int, int], key: int | None, min_words: int) -> tuple:
    """The text without repeated passages, and these passages.

    ``seen`` maps digests of runs to the key of the text that keeps them. A
    passage that the text itself repeats stays at its first place. Passages
    that come from different texts are listed one by one.
    """
    edges, words, runs = chunk_runs(text, min_words)
    own: dict[int, int] = {}
    # Where each chunk is kept, and where it is kept together with the chunk before it:
    # another text's key goes before the text's own.
    places: list[tuple | None] = [None] * len(words)
    joined: list[tuple | None] = [None] * len(words)
    for first, end, digest in runs:
        if digest in seen:
            place = (False, seen[digest])
        elif own.setdefault(digest, end) <= first:
            place = (True, key)
        else:
            continue
        for i in range(first, end):
            if places[i] is None or place < places[i]:
                places[i] = place
            if i > first and (joined[i] is None or place < joined[i]):
                joined[i] = place
    kept, spans, at, chars, i = [], [], 0, 0, 0
    while i < len(places):
        j = i + 1
        if places[i] is not None:
            while j < len(places) and places[i] == places[j] == joined[j]:
                j += 1
            a, b = edges[i], edges[j]
            chars += len(text[at:a].decode("utf-8", "replace"))
            passage = text[a:b].decode("utf-8", "replace")
            spans.append(
                {
                    "start": chars,
                    "end": chars + len(passage),
                    "words": sum(words[i:j]),
                    "kept_in": places[i][1],
                    "passage": passage,
                }
            )
            kept.append(text[at:a])
            chars += len(passage)
            at = b
        i = j
    kept.append(text[at:])
    return b"".join(kept).decode("utf-8", "replace"), spans


def with_first(single: DataFrame, key: str, shares: int = SHARES) -> DataFrame:
    """Rows whose ``digest`` occurs under several keys, with the smallest of them in ``first``.

    The rows of a common digest are dealt into parts, so that none holds more
    than one in ``shares`` of all rows. Fewer than ``shares`` digests can be so
    common, which bounds what is broadcast.
    """
    shared = (
        single.groupBy("digest")
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("copies"))
        .where("first != last")
        .select("digest", "first", "copies")
    )
    shared = keep(shared, "shared", compression="lz4").df
    total = shared.agg(F.sum("copies")).first()[0] or 1
    parts = F.ceil(F.col("copies") * shares / total).cast("int")
    common = shared.select("digest", parts.alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64(key), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = single.join(F.broadcast(common), "digest", "left").select(key, "digest", part.alias("part"))
    firsts = shared.select("digest", "first", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return dealt.join(firsts, ["digest", "part"]).drop("part")


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and listed in ``repeats``.

    ``repeats`` is an array of start, end (code points in the old text), words,
    kept_in (the key of the text that keeps the passage) and passage. Next to
    another one, a passage may hold fewer than ``min_words`` words. A null text
    becomes empty. Rows with equal keys count as one text; a row without
    key loses only what it repeats itself. Every row gives one row.
    """

    def start() -> Callable[[bytes], tuple]:
        return lambda value: ([digest for _, _, digest in chunk_runs(value, min_words)[2]],)

    found = with_text_columns(docs.select(key, text), text, "digests array<bigint>", start)
    found = keep(found.select(key, "digests"), "chunks", compression="lz4").df
    single = found.select(key, F.explode(F.array_distinct("digests")).alias("digest"))
    copies = (
        with_first(single, key)
        .where(F.col(key) != F.col("first"))
        .groupBy(F.col(key).alias("__key"))
        .agg(F.collect_list(F.struct("digest", "first")).alias("__seen"))
    )
    joined = docs.join(copies, F.col(key) == F.col("__key"), "left").select(
        *(docs[f"`{name}`"] for name in docs.columns if name != "repeats"),
        "__seen",
        docs[key].alias("__key"),
    )

    def begin() -> Callable[..., tuple]:
        def cut(value: bytes, seen: list[dict] | None, own: int | None) -> tuple:
            known = {row["digest"]: row["first"] for row in seen or ()}
            return cut_repeats(value, known, own, min_words)

        return cut

    kind = dict(docs.dtypes)[key]
    fields = (
        f"`{text}` string, repeats array<struct<start: bigint, end: bigint, "
        f"words: bigint, kept_in: {kind}, passage: string>>"
    )
    return with_text_columns(joined, text, fields, begin, beside=("__seen", "__key"))
