"""Reusable column expressions."""
from spindle.functions.text import (
    TOKEN_PATTERNS,
    alphabetic_only,
    first_letter,
    lower_tokens,
    split_single_spaces,
    strip_trailing_cr,
    tokens,
)

__all__ = [
    "TOKEN_PATTERNS",
    "alphabetic_only",
    "first_letter",
    "lower_tokens",
    "split_single_spaces",
    "strip_trailing_cr",
    "tokens",
]
