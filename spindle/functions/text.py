"""Column expressions for lines and tokens.

Four tokenizer rules are supported; they are not interchangeable:

- ``delimiters``: split on whitespace and punctuation, backslash included.
- ``regex``: split on whitespace (vertical tab and CR too) and punctuation, backslash excluded.
- ``whitespace``: split on whitespace only; punctuation stays inside tokens.
- ``space``: split at every single space; case, punctuation and empty tokens are kept.

The first three lower-case each token (after splitting, so that context-dependent mappings such as a
word-final sigma see the token, not the line) with Spark's locale-free Unicode mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that separates words in the ``delimiters`` and ``regex`` rules:
# * $ & # / " ' , . : ; ? ! [ ] ( ) { } < > ~ - _   (``delimiters`` adds the backslash)
PUNCTUATION = "*$&#/\"',.:;?![](){}<>~-_"

# Token patterns (Java regular expressions): a token is a maximal run of characters outside the set.
TOKEN_PATTERNS = {
    # space, tab, LF, FF, the punctuation and backslash
    "delimiters": "[^ \\t\\n\\f*$&#/\"'\\\\,.:;?!\\[\\](){}<>~_-]+",
    # space, tab, LF, VT, FF, CR and the punctuation; backslash is an ordinary character
    "regex": "[^ \\t\\n\\x0B\\f\\r*$&#/\"',.:;?!\\[\\](){}<>~_-]+",
    # space, tab, LF, CR, FF
    "whitespace": "[^ \\t\\n\\r\\f]+",
}

TOKENIZER_MODES = ("delimiters", "regex", "whitespace", "space")


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line (CRLF files), nothing else."""
    return F.regexp_replace(line, "\\r\\z", "")


def lower_tokens(tokens: Column) -> Column:
    """Lower-case every element of a token array."""
    return F.transform(tokens, lambda t: F.lower(t))


def split_single_spaces(line: Column) -> Column:
    """Split at each single space: leading and inner empty tokens kept, trailing ones dropped.

    An empty line gives one empty token; a non-empty line of only spaces gives none.
    """
    trimmed = F.regexp_replace(line, " +\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokens(line: Column, mode: str) -> Column:
    """The token array of a line under one of the four rules."""
    if mode == "space":
        return split_single_spaces(line)
    if mode not in TOKEN_PATTERNS:
        raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {TOKENIZER_MODES}")
    return lower_tokens(F.regexp_extract_all(line, F.lit(TOKEN_PATTERNS[mode]), 0))


def alphabetic_only(tokens_col: Column) -> Column:
    """Keep the tokens whose first character is an ASCII letter a to z."""
    return F.filter(tokens_col, lambda t: t.rlike("^[a-z]"))


def first_letter(term: Column) -> Column:
    return F.substring(term, 1, 1)
