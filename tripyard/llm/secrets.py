"""Secrets in text: assigned values, access keys, long hex runs, and credentials in parts.

Some credentials cannot be told from ordinary text on their own: a login name, a
long random-looking string, a host.  They are reported only when parts that
complement each other stand close together, as they do in a leaked
configuration.  The parts of a text are joined by their intervals: each part
reaches ``REACH`` characters to either side but not past a blank line.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.llm.tables import add_columns

# Characters between the parts of one credential, at most.
REACH = 400

# Kinds reported wherever they stand, in the order that breaks ties of position.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORD = re.compile("passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)

# Kinds reported only beside a complement.
LOGIN = re.compile(
    r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{3,})""",
    re.ASCII | re.IGNORECASE,
)
ENDPOINT = re.compile(r"""\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\s"'<>]{4,}""", re.ASCII)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
HAS_ENDPOINT, HAS_LOGIN = "://", re.compile("user|login|account|client|access", re.ASCII | re.IGNORECASE)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
# What a weak part needs close by: another part of one of these kinds.  A parameter
# is an opaque value after '=' in an address; ordinary links have them too, so an
# address does not complement it.
COMPLEMENTS = {
    "login": ("assign", "hex", "opaque", "parameter"),
    "endpoint": ("assign", "access", "opaque"),
    "opaque": ("access", "login", "endpoint"),
    "parameter": ("access", "login"),
}
KINDS = ("assign", "access", "hex", "login", "endpoint", "opaque", "parameter")

Span = tuple[int, int, str]


def certain_spans(text: str) -> list[Span]:
    """The spans that are secrets by themselves, as (start, end, kind) in order."""
    found = []
    if ASSIGN_WORD.search(text):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def linked_spans(text: str, certain: list[Span]) -> list[Span]:
    """Weak parts with a complement in reach, found by joining sorted intervals."""
    weak: list[Span] = []
    if HAS_ENDPOINT in text:
        weak += [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    if HAS_LOGIN.search(text):
        weak += [(*m.span(), "login") for m in LOGIN.finditer(text)]
    if weak or any(kind == "access" for _, _, kind in certain):
        places = [s for s in weak if s[2] == "endpoint"]
        weak += [(*m.span(), _opaque_kind(text, m.start(), places)) for m in OPAQUE.finditer(text)]
    weak = _apart(weak, certain)
    if not weak:
        return []
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    scope = lambda s: bisect_right(breaks, s[0])
    parts: dict[tuple[int, str], list[Span]] = {}
    for s in sorted(certain + weak):
        parts.setdefault((scope(s), s[2]), []).append(s)
    # For each part the furthest end so far, since a long part can outreach those that start after it.
    ends = {key: list(accumulate((b for _, b, _ in spans), max)) for key, spans in parts.items()}

    def complemented(s: Span) -> bool:
        """Whether a complement lies within reach, measured between the nearest ends."""
        for kind in COMPLEMENTS[s[2]]:
            key = scope(s), kind
            before = bisect_right(parts.get(key, []), (s[1] + REACH, len(text), ""))
            if before and ends[key][before - 1] >= s[0] - REACH:
                return True
        return False

    return [s for s in weak if complemented(s)]


def _opaque_kind(text: str, start: int, places: list[Span]) -> str:
    """Whether an opaque value stands by itself or as a parameter in one of the sorted addresses."""
    at = bisect_left(places, (start,)) - 1
    return "parameter" if at >= 0 and start < places[at][1] and text[start - 1] == "=" else "opaque"


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others, which are sorted."""
    ends = list(accumulate((b for _, b, _ in others), max))
    before = lambda s: bisect_left(others, (s[1],))  # those that start before the span ends
    return [s for s in spans if not (n := before(s)) or ends[n - 1] <= s[0]]


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The certain spans and those added by linking, each in order."""
    certain = certain_spans(text)
    return certain, linked_spans(text, certain)


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the secret spans of each whole text; a null or empty text has none.

    ``certain_spans`` and ``spans`` hold ``kind:start:end`` joined by commas, in
    code points with the end exclusive, by start and then by kind; ``spans`` also
    has the linked parts.  ``n_assign``, ``n_access``, ``n_hex`` and ``n_linked``
    count them.
    """

    def scan(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts:
            certain, linked = secret_spans(text.as_py() or "")
            kinds = [kind for _, _, kind in certain]
            every = sorted(certain + linked, key=lambda s: (s[0], KINDS.index(s[2]))) if linked else certain
            rows.append((*map(kinds.count, KINDS[:3]), len(linked), as_text(certain), as_text(every)))
        types = [pa.int64()] * 4 + [pa.string()] * 2
        return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]

    new = "n_assign long, n_access long, n_hex long, n_linked long, certain_spans string, spans string"
    return add_columns(docs, text_col, new, scan)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret span of a text by ``mask``; other texts and nulls stay as they are."""

    def masked(text: str | None) -> str | None:
        certain, linked = secret_spans(text or "")
        if not certain and not linked:
            return text
        out, end = [], 0
        for a, b, _ in sorted(certain + linked):
            if a >= end:
                out += [text[end:a], mask]
            end = max(end, b)
        return "".join(out) + text[end:]

    names = docs.columns
    new = add_columns(docs, text_col, f"`{text_col}` string", lambda texts: [pa.array((masked(t.as_py()) for t in texts), pa.string())])
    return new.select(*[f"`{c}`" for c in names])
