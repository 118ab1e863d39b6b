"""Column expressions shared by the operators."""

from quarry.functions.strings import (
    WHITESPACE,
    parse_int,
    nonblank_tokens,
    parse_long,
    split_keep_leading,
    strip_low,
    utf16_length,
    word_tokens,
)

__all__ = [
    "WHITESPACE",
    "parse_int",
    "nonblank_tokens",
    "parse_long",
    "split_keep_leading",
    "strip_low",
    "utf16_length",
    "word_tokens",
]
