"""Byte-level byte-pair encoding as a finite-state transducer, and streaming decoding.

A rank file (token bytes and their merge rank) is compiled into a transducer
that reads a piece of text byte by byte. After each byte exactly one token can
end the encoding of what was read so far, and which one it is depends only on
the tokens that may still be growing. Those sets of growing tokens are the
transducer's states. They are determinised lazily: a state and its transitions
come into being when some text first needs them, and all are dropped when
there are too many, so memory stays bounded on any corpus.

Tokens leave the transducer once no continuation can change them, which is the
bounded lookahead: at most as many bytes as the longest token, plus the few
tokens on which the growing ones still disagree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from reelstat.llm.arrow import with_text_columns

#: Pieces that byte-level rank files are applied to, one by one.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Words with the blank before them, and runs of white space: no piece crosses their edges.
#: Python counts the four separators 1C to 1F as white space, the split pattern does not.
_UNITS = re.compile(
    r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
)

_START = -1


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the text of a rank file (base64 token, blank, rank)."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in data.splitlines() if line)
    }


class Transducer:
    """Encodes pieces of bytes; states are built when first needed.

    ``max_states`` bounds the states kept at a time.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.max_states = max_states
        self._fits: dict[tuple[int, int], bool] = {}
        self._made_of: dict[int, list[int]] = {}
        self._child: dict[tuple[int, int], int] = {}
        self._token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._child.setdefault((node, byte), len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(None)
            self._token_at[node] = rank
        self._reset()

    def _reset(self) -> None:
        start = ((0, _START),)
        self._states = [start]
        self._number = {start: 0}
        self._next: list[dict[int, tuple[int, int]]] = [{}]

    def merge(self, piece: bytes, parts_left: int = 1) -> list[int]:
        """The defining procedure: join the adjacent pair of lowest rank until none can be joined."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            joined = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            best = min((rank for rank in joined if rank is not None), default=None)
            if best is None:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> list[int]:
        """The two tokens whose joining made this one; one entry if merging never makes it."""
        halves = self._made_of.get(token)
        if halves is None:
            text = self.token_bytes[token]
            halves = self.merge(text, parts_left=2)
            if len(text) > 1 and (
                len(halves) != 2 or self.merge(text) != [token]
            ):
                halves = []
            self._made_of[token] = halves
        return halves

    def _follows(self, before: int, token: int) -> bool:
        """Whether merging leaves these two tokens side by side as they are.

        Undoes the joins next to the border, latest first. The tokens stay
        apart unless two parts that met there could have been joined earlier
        than the join just undone.
        """
        if not self._halves(token):
            return False
        if before == _START:
            return True
        pair = (before, token)
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) > 20 * self.max_states:
                self._fits.clear()
            known = self._fits[pair] = self._apart(before, token)
        return known

    def _apart(self, left: int, right: int) -> bool:
        undone = float("inf")
        while True:
            joined = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
            if joined is not None and joined < undone:
                return False
            left_made = left if self.length[left] > 1 else -1
            right_made = right if self.length[right] > 1 else -1
            if left_made == right_made == -1:
                return True
            if left_made > right_made:
                undone, left = left, self._halves(left)[1]
            else:  # of equal joins the left one comes first
                undone, right = right + 0.5, self._halves(right)[0]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of a state on a byte: the next state, and the token that ends here."""
        growing, last = [], None
        for node, before in self._states[state]:
            child = self._child.get((node, byte))
            if child is None:
                continue
            growing.append((child, before))
            token = self._token_at[child]
            if last is None and token is not None and self._follows(before, token):
                last = token
        if last is None:
            raise ValueError(f"the ranks hold no token for byte {byte}")
        growing = [
            thread for thread in growing if thread[0] in self._inner
        ] + [(0, last)]
        key = tuple(growing)
        number = self._number.get(key)
        if number is None:
            number = self._number[key] = len(self._states)
            self._states.append(key)
            self._next.append({})
        step = self._next[state][byte] = (number, last)
        return step

    @property
    def _inner(self) -> set[int]:
        inner = self.__dict__.get("_inner_nodes")
        if inner is None:
            inner = self.__dict__["_inner_nodes"] = {node for node, _ in self._child}
        return inner

    def stream(self, piece: Iterable[int]) -> Iterator[int]:
        """Tokens of a piece, each as soon as no further byte can change it."""
        if len(self._states) > self.max_states:
            self._reset()
        state, last, transitions, length = 0, [], self._next, self.length
        limit = 8 * self.longest
        for byte in piece:
            step = transitions[state].get(byte) or self._step(state, byte)
            state = step[0]
            last.append(step[1])
            if len(last) >= limit:
                done = self._settled(last)
                yield from self._back(last, done)
                del last[:done]
                limit = len(last) + 8 * self.longest
        at, out = len(last), []
        while at:
            token = last[at - 1]
            out.append(token)
            at -= length[token]
        yield from reversed(out)

    def _settled(self, last: list[int]) -> int:
        """How many of the bytes read lie in tokens that every growing token agrees on."""
        ends = set(range(max(1, len(last) - self.longest), len(last) + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - self.length[last[end - 1]] if end else 0)
        return ends.pop()

    def _back(self, last: list[int], end: int) -> list[int]:
        out = []
        while end:
            out.append(last[end - 1])
            end -= self.length[last[end - 1]]
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece; a piece that is a token itself stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(piece) > 8 * self.longest:
            return list(self.stream(piece))
        if len(self._states) > self.max_states:
            self._reset()
        state, last, transitions, length = 0, [], self._next, self.length
        for byte in piece:
            state, token = transitions[state].get(byte) or self._step(state, byte)
            last.append(token)
        at, out = len(last), []
        while at:
            token = last[at - 1]
            out.append(token)
            at -= length[token]
        out.reverse()
        return out


class TextEncoder(dict):
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    Maps a word (with what follows it up to the next blank) to its ids. Words
    are encoded when first seen and forgotten when there are over ``max_words``.
    """

    def __init__(self, encode_piece: Callable[[str], list[int]], max_words: int = 400_000):
        super().__init__()
        self.encode_piece = encode_piece
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode_piece(word), "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of one text. White space belongs to one word only where runs of it are short."""
        if _LONG_BLANKS.search(text):
            return b"".join(map(self.__getitem__, _UNITS.findall(text)))
        first, *rest = text.split(" ")
        return b"".join(map(self.__getitem__, ([first] if first else []) + [" " + w for w in rest]))


#: A blank between white space, or at the end after white space: its piece reaches over the blank.
_LONG_BLANKS = re.compile(r"\s \s|\s $|^ +$")


class Utf8Stream:
    """Turns bytes that arrive in pieces into text, never splitting a character.

    The state is the number of bytes that the open character still lacks and
    the bytes held back for it.
    """

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> str:
        """All characters that are complete by now."""
        data = self.held + data
        end = len(data)
        for back in range(1, min(4, end) + 1):
            byte = data[end - back]
            if byte >= 0xC0:  # starts a character of 2 to 4 bytes
                needed = 2 + (byte >= 0xE0) + (byte >= 0xF0)
                end -= back if needed > back else 0
                break
            if byte < 0x80:
                break
        self.held = data[end:]
        return data[:end].decode("utf-8", "replace")

    def finish(self) -> str:
        """What is left; an unfinished character becomes the replacement character."""
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


def decode(ids: bytes, token_bytes: list[bytes], step: int = 65_536) -> Iterator[str]:
    """Text of token ids (as written by ``TextEncoder``), piece by piece."""
    stream = Utf8Stream()
    numbers = np.frombuffer(ids, "<u4")
    for at in range(0, len(numbers), step):
        part = numbers[at : at + step].tolist()
        yield stream.feed(b"".join(map(token_bytes.__getitem__, part)))
    yield stream.finish()


@lru_cache(maxsize=2)
def _compiled(data: bytes) -> tuple[TextEncoder, list[bytes]]:
    """Encoder and token bytes of a rank file; kept by the Python worker for its next tasks."""
    transducer = Transducer(read_ranks(data))
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_piece(word: str) -> list[int]:
        return [t for piece in split(word) for t in transducer.encode(piece.encode())]

    top = max(transducer.token_bytes, default=-1)
    return TextEncoder(encode_piece), [
        transducer.token_bytes.get(i, b"") for i in range(top + 1)
    ]


def with_tokens(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit) and ``decoded``, their text again.

    ``rank_file`` is read on the driver and sent along. A null or empty text
    has no ids. Columns of these names are replaced, all others pass.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable[[bytes], tuple]:
        encoder, token_bytes = _compiled(ranks.value)

        def encode(value: bytes) -> tuple:
            ids = encoder.encode(value.decode())
            return ids, "".join(decode(ids, token_bytes))

        return encode

    return with_text_columns(docs, text, "ids binary, decoded string", start)
