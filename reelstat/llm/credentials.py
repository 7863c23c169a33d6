"""Secret scans with multipart credential linking.

Some secrets show by their form alone: assignments to a password or token,
cloud access keys, long hexadecimal strings. A bare random-looking string is
only a weak candidate. It is reported when the parts that make it usable are
near: the id of a cloud access key, whose service is known, or else something
that names an account, and an endpoint to use it on. Parts are near if they start
within a fixed distance of the candidate. Everything is a column expression: no
Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.expressions import let, whole

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "linked")
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)"
)
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_ID = r"AKIA[A-Z0-9]{12,}"
ACCOUNT = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,}"""
ENDPOINT = r"""(?i:[a-z][a-z0-9+]{1,12}://[^\s"'<>]{4,}|(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,})"""
WEAK = r"(?<![A-Za-z0-9+/_=.-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}+"
#: Parts belong to a candidate if they start at most this many characters before or after it.
SCOPE = 400
PLACEHOLDER = "[secret]"

_FROM, _TO = "\u0001", "\u0002"
_SPAN = "array<struct<start: int, kind: int, end: int>>"


def _found(text: Column, pattern: str, kind: int, value: int = 0) -> Column:
    """Spans of a pattern's matches, leftmost first; ``value``: least length of group 2.

    Matches are marked in the text, which is then split behind each. The
    marks must not occur in ``text``.
    """
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"{_FROM}$0{_TO}"))

    def add(done: Column, piece: Column) -> Column:
        end = done["at"] + F.char_length(piece) - 1
        span = F.struct(
            (done["at"] + F.instr(piece, _FROM) - 1).alias("start"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
        )
        more = F.concat(done["spans"], F.array(span))
        if value:
            given = F.regexp_extract(F.substring_index(piece, _FROM, -1), pattern, 2)
            more = F.when(F.char_length(given) >= value, more).otherwise(done["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return let(
        F.split(marked, _TO),
        lambda pieces: F.aggregate(
            F.slice(pieces, 1, F.size(pieces) - 1), nothing, add, lambda done: done["spans"]
        ),
    )


def _linked(text: Column, certain: Column) -> Column:
    """Weak candidates with a key id, or an account and an endpoint, within ``SCOPE``, outside certain spans."""
    none = F.array().cast(_SPAN)

    def near(parts: Column, span: Column) -> Column:
        return F.exists(parts, lambda part: F.abs(part["start"] - span["start"]) <= SCOPE)

    def link(parts: Column) -> Column:
        taken = F.transform(certain, lambda s: s["end"])
        usable = (F.size(parts["key_ids"]) > 0) | (F.size(parts["endpoints"]) > 0)
        return F.filter(
            F.when(usable, _found(text, WEAK, KINDS.index("linked"))).otherwise(none),
            lambda s: (near(parts["key_ids"], s) | (near(parts["accounts"], s) & near(parts["endpoints"], s)))
            & ~F.array_contains(taken, s["end"]),
        )

    def with_endpoints(accounts: Column) -> Column:
        # Endpoints matter only beside accounts.
        endpoints = F.when(F.size(accounts) > 0, _found(text, ENDPOINT, 0)).otherwise(none)
        return F.struct(
            _found(text, KEY_ID, 0).alias("key_ids"), accounts.alias("accounts"), endpoints.alias("endpoints")
        )

    return let(let(_found(text, ACCOUNT, 0), with_endpoints), link)


def secret_spans(text: Column) -> Column:
    """Array of spans (start, kind, end) in code points, end exclusive, by start and then kind.

    ``kind`` is an index into ``KINDS``. Spans of different kinds may overlap.
    """
    plain = F.translate(text, _FROM + _TO, "\u0003\u0003")

    def scan(line: Column) -> Column:
        certain = F.concat(
            _found(line, ASSIGN, 0, ASSIGN_VALUE), _found(line, ACCESS, 1), _found(line, HEX, 2)
        )
        return let(
            certain, lambda spans: F.sort_array(F.concat(spans, _linked(line, spans)))
        )

    return let(plain, scan)


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each whole text.

    A null or empty text has none. A column named ``secrets`` is replaced.
    """
    return docs.withColumn("secrets", secret_spans(whole(text)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """The text with every secret replaced; overlapping spans become one placeholder."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        apart = (span["start"] >= done["at"]) & (span["end"] > span["start"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(done["out"], gap, F.lit(placeholder)))
            .otherwise(done["out"])
            .alias("out"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans,
        nothing,
        cut,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )
