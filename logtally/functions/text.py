"""Tokenizing and case folding of text columns.

A token is a maximal run of characters other than the six ASCII white-space
characters: space, tab, line feed, vertical tab (U+000B), form feed and
carriage return. That is Java's ``\\s`` class; Unicode spaces such as the
no-break space belong to tokens. Case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"
TOKEN_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(line: Column | str) -> Column:
    """Array of the tokens of ``line`` in order; empty for blank lines, null for null."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def tokenize_kept(line: Column | str) -> Column:
    """Tokens in the legacy whitespace-split form.

    An empty line gives ``[""]``; a line of separators only gives ``[]``; a line
    that starts with a separator gets one leading ``""``. Trailing separators
    never add a token.
    """
    line = _col(line)
    tokens = tokenize(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(F.size(tokens) == 0, tokens)
        .when(line.rlike("^" + SEPARATOR_CLASS), F.concat(F.array(F.lit("")), tokens))
        .otherwise(tokens)
    )


def fold_case(text: Column | str) -> Column:
    """Full Unicode lower-casing (final sigma becomes ς, İ becomes i + U+0307)."""
    return F.lower(_col(text))
