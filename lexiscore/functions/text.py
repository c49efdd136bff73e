"""Text expressions: the word tokenizer, the digit-token test and text scrubbing.

The tokenizer follows Unicode word boundaries closely enough for review text:
a token is a maximal run of letters (with their combining marks), decimal
digits of any script and underscores.  An apostrophe (' or ’) or a period
between two letters stays inside a token (``didn't``, ``u.s.a``), as does a
period, comma, apostrophe or semicolon between two digits (``4.5``, ``1,200``).
Everything else separates and is dropped.  Scripts written without spaces give
one token per run.

The pattern uses possessive quantifiers so that the Java regex engine never
backtracks: a single token of tens of thousands of characters is matched in
linear time and without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One word token, applied to lower-cased text.
WORD_PATTERN = (
    r"[\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*+"
    r"(?:(?:(?<=[\p{L}\p{M}])['’.](?=\p{L})|(?<=\p{Nd})['’.,;](?=\p{Nd}))"
    r"[\p{L}\p{M}\p{Nd}_]++)*+"
)

# A token made only of decimal digits of any script (Java's \d is ASCII only).
DIGITS_ONLY_PATTERN = r"^\p{Nd}+$"

# Short links such as https://t.co/AbC123 and the HTML entity &amp;.
SHORT_LINK_OR_AMP_PATTERN = r"https://t\.co/[A-Za-z0-9]+|&amp;"


def word_tokens(text: Column) -> Column:
    """Array of the lower-cased word tokens of ``text`` in reading order (NULL for NULL)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def is_digits(word: Column) -> Column:
    """True when the token consists only of decimal digits (any script)."""
    return word.rlike(DIGITS_ONLY_PATTERN)


def scrub(text: Column) -> Column:
    """Delete short links and ``&amp;`` from text, left to right; NULL stays NULL."""
    return F.regexp_replace(text, F.lit(SHORT_LINK_OR_AMP_PATTERN), F.lit(""))


def split_words(text: Column, separator: str) -> Column:
    """Lower-case ``text`` and cut it at every match of ``separator``, dropping empty pieces."""
    pieces = F.split(F.lower(text), separator, -1)
    return F.filter(pieces, lambda piece: piece != F.lit(""))
