"""Tokens, hashtags and keyword matches as array expressions.

Splitting, filtering and cleaning run inside generated code through ``split`` and the
higher-order ``filter``/``transform`` functions; no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_values(df: DataFrame, array: Column, name: str, *keep: str | Column) -> DataFrame:
    """One row per element of ``array`` (NULL or empty arrays give none), keeping ``keep`` columns.

    ``explode_outer`` plus a NULL filter is used instead of ``explode`` so that Spark does
    not copy the array expression into a filter below an earlier shuffle, where it would be
    computed twice and would stop identical subplans from sharing their shuffle.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).filter(F.col(name).isNotNull())


def drop_empty(tokens: Column) -> Column:
    """Remove empty strings (``array_remove`` runs in generated code, unlike a lambda filter)."""
    return F.array_remove(tokens, "")


def whitespace_tokens(text: str | Column) -> Column:
    """Split on runs of any whitespace (space, tab, CR, LF...), empty tokens dropped; NULL stays NULL."""
    return drop_empty(F.split(_col(text), r"\s+"))


def space_tokens(text: str | Column) -> Column:
    """Split on the space character only, empty tokens dropped; line breaks stay inside tokens."""
    return drop_empty(F.split(_col(text), " "))


def printed_row_tokens(text: str | Column) -> Column:
    """Tokens of the printed row ``[text]`` split on single spaces, as older reports tokenised posts.

    The first and last words carry a bracket, and words around a line break stay glued.
    """
    return F.split(F.concat(F.lit("["), _col(text), F.lit("]")), " ")


def hashtags(text: str | Column, compat: bool = False) -> Column:
    """Hashtags of a text: whitespace tokens starting with ``#``, reduced to ASCII letters and digits.

    Case is kept, punctuation glued to a tag is removed, and a bare ``#`` or a wholly
    non-ASCII tag (which reduce to nothing) is dropped.  ``compat=True`` takes the tokens
    of the printed row instead, which loses a tag that opens the post and glues a tag to
    the first word of the next line.

    The tags are cut out with one regular expression, then cleaned together: joined on
    spaces (a tag holds none), stripped of everything but letters, digits and the joining
    spaces, and split again.  Everything stays in generated code.
    """
    if compat:
        source = F.concat(F.lit("["), _col(text), F.lit("]"))
        tags = F.regexp_extract_all(source, F.lit(r"(?<![^ ])#[^ ]*"), 0)
    else:
        tags = F.regexp_extract_all(_col(text), F.lit(r"(?<!\S)#\S*"), 0)
    cleaned = F.regexp_replace(F.array_join(tags, " "), "[^A-Za-z0-9 ]", "")
    return drop_empty(F.split(cleaned, " "))


def word_tokens(text: str | Column) -> Column:
    """Lower-cased tokens split at every character other than a letter, a digit or ``_``."""
    return drop_empty(F.split(F.lower(_col(text)), r"[^\p{L}\p{Nd}_]+"))


def mentions_any(text: str | Column, keywords: Sequence[str]) -> Column:
    """True when a word token of the text equals a keyword, ignoring case (``#Topic3!`` matches ``topic3``)."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.coalesce(F.arrays_overlap(word_tokens(text), wanted), F.lit(False))
