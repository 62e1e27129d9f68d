"""Text column expressions: the model input text, author names, keywords, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Models read at most this many Unicode code points of title and body.
TEXT_LIMIT = 512

# A token is a maximal run of Unicode letters, combining marks and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def full_text(title: Column, body: Column) -> Column:
    """Title, a newline and a space, then the body; null parts count as empty."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit("\n "), F.coalesce(body, F.lit("")))


def post_text(title: Column, body: Column, limit: int = TEXT_LIMIT) -> Column:
    """The text a model reads, cut to ``limit`` code points even mid-word."""
    return F.substring(full_text(title, body), 1, limit)


def author_name(author: Column) -> Column:
    """The author as a string; a missing author reads as 'None'."""
    return F.coalesce(author, F.lit("None"))


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when the text contains any of the lower-cased keywords as written.

    The text itself is not case-folded, so 'Corvin' does not match 'corvin'.
    """
    if not keywords:
        return F.lit(False)
    cond = None
    for k in keywords:
        c = text.contains(k.lower())
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def tokens(text: Column) -> Column:
    """Array of tokens in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def trim_space(s: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
