"""Secrets in text: known credential patterns, and literals assigned to
sensitive names.

Source and configuration syntax (``name = "literal"``, ``name: literal``,
``name: type = "literal"``, ``"name": "literal"``, ``NAME=literal``) is read into pairs of a name and a
value.  A value that is itself a name stands for the literal last assigned to
it, so a secret kept under a harmless name and handed on to a sensitive one is
found where it is written.  A literal is reported when the sensitivity of the
names it reaches and its own look of randomness together pass a threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidings.llm.batches import map_texts

# Patterns of credentials that count wherever they stand, with the group that
# must reach the least length.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "named")

# Words of names and how strongly they say that a value is secret.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "pwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "token": 0.9,
    "apikey": 1.0,
    "api_key": 1.0,
    "private_key": 1.0,
    "access_key": 1.0,
    "encryption_key": 1.0,
    "encrypt_key": 1.0,
    "signing_key": 1.0,
    "ssh_key": 1.0,
    "master_key": 1.0,
    "session_key": 1.0,
    "shared_key": 1.0,
    "deploy_key": 1.0,
    "account_key": 1.0,
    "credential": 0.9,
    "auth": 0.6,
    "signature": 0.5,
    "key": 0.4,
}
THRESHOLD = 1.2

# A name, a type before "=" if one is declared, and the value.
_PAIR = re.compile(
    r"""(?<![\w$.-])["']?([A-Za-z_$][\w$.-]*+)["']?
        (?:[ \t]*+:[ \t]*+&?(?:'\w++[ ])?[A-Za-z_][\w.:]*+
            (?:\[[^\]\n]{0,200}+\]++|<[^>\n]{0,200}+>++|\?|[ \t]*+\|[ \t]*+[\w.]++)*+(?=[ \t]*+=(?![=>])))?
        [ \t]*(?::=|=>|=|:)[ \t]*+
        (?:"([^"\n]*+)"|'([^'\n]*+)'|`([^`\n]*+)`|([^\s"'`,;(){}\[\]<>]++))""",
    re.VERBOSE | re.ASCII,
)
_SEPARATOR = re.compile(r"[=:]")
# Unquoted values that are ordinary text: words, also joined ones, and links without a login.
_ORDINARY = re.compile(r"(?:https?://[^\s@]*|[A-Za-z]?[a-z]+(?:[-_./][A-Za-z]?[a-z]+)*|[A-Z]+)[.!?]*", re.ASCII)


class Span(NamedTuple):
    """A finding; ``end`` is exclusive, positions count code points."""

    kind: str
    start: int
    end: int


def known_patterns(text: str) -> list[Span]:
    """Spans of the credential patterns, leftmost and without overlap per kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


@lru_cache(10_000)
def sensitivity(name: str) -> float:
    """How strongly a name says that its value is secret, 0 to 1."""
    words = re.findall("[a-z]+", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower())
    runs = words + [a + b for a, b in pairwise(words)]
    return max((weight for part, weight in SENSITIVE.items() for run in runs if _says(run, part.replace("_", ""))), default=0.0)


def _says(run: str, part: str) -> bool:
    """Whole words count, in singular or plural; long ones also at the end of a word."""
    run = run if run == part else run.removesuffix("s")
    return run == part or len(part) >= 6 and run.endswith(part)


def randomness(literal: str) -> float:
    """0 to 1: entropy per character against six bits, less for short literals
    and those with white space."""
    if len(literal) < 8 or re.search(r"\s", literal):
        return 0.0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, entropy / 6) * min(1.0, n / 12)


def named_literals(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    if not _SEPARATOR.search(text):
        return []
    held: dict[str, tuple[int, int]] = {}
    score: dict[tuple[int, int], float] = {}
    for match in _PAIR.finditer(text):
        name, group = match[1], match.lastindex
        value = match[group]
        if group == 5 and value in held:
            where = held[value]
        elif value and not (group == 5 and _ORDINARY.fullmatch(value)):
            where = match.span(group)
        else:
            continue
        held[name] = where
        score[where] = max(score.get(where, 0.0), sensitivity(name))
    return [
        Span("named", start, end) for (start, end), weight in score.items() if weight and weight + randomness(text[start:end]) >= THRESHOLD
    ]


def find_secrets(text: str) -> list[Span]:
    """All findings by start, then kind; literals that a known pattern
    covers wholly are not repeated."""
    found = known_patterns(text)
    base = sorted(found, key=lambda s: s.start)
    new, at, covered = [], 0, 0
    for span in sorted(named_literals(text), key=lambda s: s.start):
        while at < len(base) and base[at].start <= span.start:
            covered = max(covered, base[at].end)
            at += 1
        if span.end > covered:
            new.append(span)
    return sorted(found + new, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str, spans: Sequence[Span], mark: str = "[secret]") -> str:
    """``text`` with every span, overlapping ones as one, replaced by ``mark``."""
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: s.start):
        if not parts or span.start >= end:
            parts += [text[end : span.start], mark]
        end = max(end, span.end)
    return "".join(parts) + text[end:]


def scan_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns, the ``secrets`` of every whole text (kind, start, end) and
    the ``redacted`` text.  Null and empty texts have none; a null text stays null
    only in its own column, its redacted text is empty."""

    def scan(texts: list[str]) -> list[list]:
        spans = [find_secrets(t) for t in texts]
        return [[[s._asdict() for s in found] for found in spans], [redact(t, s) if s else t for t, s in zip(texts, spans, strict=True)]]

    return map_texts(docs, text, keep, "secrets array<struct<kind: string, start: long, end: long>>, redacted string", lambda: scan)
