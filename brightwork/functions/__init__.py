"""Scalar column helpers shared by the operators."""

from brightwork.functions.scalars import (
    DECIMAL_PATTERN,
    WHITESPACE_PATTERN,
    decode_form_or_raw,
    is_decimal,
    is_eight_digits,
    java_double_string,
    null_as_none,
    tokenize,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE_PATTERN",
    "decode_form_or_raw",
    "is_decimal",
    "is_eight_digits",
    "java_double_string",
    "null_as_none",
    "tokenize",
]
