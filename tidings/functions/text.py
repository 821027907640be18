"""Text cleaning as native Spark column expressions.

Every function maps a string column to a string (or array) column and is
built from ``regexp_replace``/``translate``/``replace`` and friends, so the
whole cleaner compiles into one projection inside whole-stage code
generation -- no Python runs per row.  Java regular expressions are used:
``\\s`` is ``[ \\t\\n\\x0B\\f\\r]`` and ``\\w`` is ``[A-Za-z0-9_]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- relay-line cleaning steps, in the order the stream cleaner applies them


def decode_utf8(c: ColumnOrName) -> Column:
    """Bytes as UTF-8 text (for binary sources such as message queues); a
    string column passes through unchanged."""
    return F.decode(_col(c), "UTF-8")


def flatten_newlines(c: ColumnOrName) -> Column:
    """A line feed followed by a carriage return becomes one space, then each
    remaining LF or CR becomes one space (so CR-LF gives two spaces)."""
    once = F.regexp_replace(_col(c), F.lit("\n\r"), F.lit(" "))
    return F.regexp_replace(once, F.lit("[\n\r]"), F.lit(" "))


def strip_urls(c: ColumnOrName) -> Column:
    """Delete lower-case ``http`` with the non-space run after it, even mid-word."""
    return F.regexp_replace(_col(c), F.lit(r"http\S+"), F.lit(""))


def strip_mentions(c: ColumnOrName) -> Column:
    """Delete ``@`` followed by an ASCII word; a lone ``@`` stays."""
    return F.regexp_replace(_col(c), F.lit(r"@\w+"), F.lit(""))


def strip_hash_marks(c: ColumnOrName) -> Column:
    """Delete ``#`` and keep the tag word."""
    return F.translate(_col(c), "#", "")


def strip_repost_marker(c: ColumnOrName) -> Column:
    """Delete upper-case ``RT`` in one left-to-right pass, even inside words."""
    return F.replace(_col(c), F.lit("RT"), F.lit(""))


def strip_colons(c: ColumnOrName) -> Column:
    """Delete ASCII colons, so ``10:30`` becomes ``1030``."""
    return F.translate(_col(c), ":", "")


def strip_quotes(c: ColumnOrName) -> Column:
    """Delete ASCII double quotes."""
    return F.translate(_col(c), '"', "")


def keep_alnum_comma(c: ColumnOrName) -> Column:
    """Each maximal run outside ASCII letters, digits and comma becomes one space."""
    return F.regexp_replace(_col(c), F.lit("[^A-Za-z0-9,]+"), F.lit(" "))


def clean_line(c: ColumnOrName) -> Column:
    """The whole stream cleaner: every step above, in order, over the whole string.

    The order matters: ``R#T`` loses its hash mark before ``RT`` is deleted, so
    it vanishes, while ``R:T`` keeps its colon until after, so it ends as ``RT``.
    Case is kept and nothing is trimmed.
    """
    out = _col(c)
    for step in (
        flatten_newlines,
        strip_urls,
        strip_mentions,
        strip_hash_marks,
        strip_repost_marker,
        strip_colons,
        strip_quotes,
        keep_alnum_comma,
    ):
        out = step(out)
    return out


def line_id(c: ColumnOrName) -> Column:
    """The part of a relayed line before its first comma (the whole line without one)."""
    return F.substring_index(_col(c), ",", 1)


def line_text(c: ColumnOrName) -> Column:
    """Everything after the first comma, later commas included; null without a comma."""
    col = _col(c)
    at = F.instr(col, ",")
    return F.when(at > 0, F.substring(col, at + 1, 2147483647))


# --- corpus normalisation shared by training and serving


def normalize_text(c: ColumnOrName) -> Column:
    """Lower-case, blank every character outside ``a-z0-9``, collapse whitespace runs.

    The result holds only ``a-z``, ``0-9`` and single spaces; nothing is
    trimmed, so one leading or trailing space can remain.  Normalising twice
    changes nothing.
    """
    lowered = F.lower(_col(c))
    masked = F.regexp_replace(lowered, F.lit("[^a-z0-9]"), F.lit(" "))
    return F.regexp_replace(masked, F.lit(r"\s{2,}"), F.lit(" "))


# Spark SQL text of ``normalize_text`` over a column named ``text``; it is what
# the saved sentiment model runs as its first stage, so training and serving
# share one definition.
NORMALIZE_TEXT_SQL = (
    "regexp_replace(regexp_replace(lower(text), '[^a-z0-9]', ' '), '\\\\s{2,}', ' ')"
)


def tokenize(c: ColumnOrName) -> Column:
    """Lower-case and split at each whitespace character, dropping trailing empty
    pieces and keeping leading ones -- the semantics of Spark ML's ``Tokenizer``.

    ``' bob'`` gives ``['', 'bob']``; ``''`` gives ``['']``; ``' '`` gives ``[]``.
    """
    col = _col(c)
    # Trailing whitespace only yields trailing empty pieces, so remove it first;
    # a non-empty all-blank text has no pieces left at all.
    right_trimmed = F.regexp_replace(F.lower(col), F.lit(r"\s+$"), F.lit(""))
    pieces = F.split(right_trimmed, r"\s", -1)
    return F.when((col != "") & (right_trimmed == ""), F.array().cast("array<string>")).otherwise(pieces)


# --- word extraction for keyword matching and lexicon scoring


def match_words(c: ColumnOrName) -> Column:
    """Maximal runs of ASCII letters, digits and underscores in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z0-9_]+"), 0)


def lexicon_words(c: ColumnOrName) -> Column:
    """Maximal runs of ``a-z`` and apostrophe in the lower-cased text; every other
    character, accented letters and digits included, separates words."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z']+"), 0)


def term_word(c: ColumnOrName) -> Column:
    """A tracked term's match word: lower-cased, with one leading ``#`` removed."""
    return F.regexp_replace(F.lower(_col(c)), F.lit("^#"), F.lit(""))
