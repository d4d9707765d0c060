"""Reusable column expressions."""

from marquee.functions.text import (
    CONTROL_AND_SPACE,
    after_marker,
    before_marker,
    contains_ignoring_case,
    extract_between,
    first_field,
    genre_list,
    parse_decimal,
    parse_int32_id,
    strip_controls,
    title_year,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "after_marker",
    "before_marker",
    "contains_ignoring_case",
    "extract_between",
    "first_field",
    "genre_list",
    "parse_decimal",
    "parse_int32_id",
    "strip_controls",
    "title_year",
]
