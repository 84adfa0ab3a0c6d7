"""String cleaning for codes, labels and field names."""

from __future__ import annotations

from collections.abc import Mapping
from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    regexp_like,
    replace,
    rtrim,
    substring_index,
    trim,
    try_element_at,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Nearly all padding is plain spaces, which trim removes much faster than btrim does.
    return btrim(trim(text), lit(WHITE_SPACE))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def slug(text: Column | str) -> Column:
    """Lowercase a label and replace spaces with underscores, preserving punctuation."""
    return replace(lower(text), lit(" "), lit("_"))


def slugify_pair(first: Column | str, second: Column | str) -> Column:
    """Join two labels into a single slug; null if either is null."""
    return slug(concat(first, lit("_"), second))


def remove_chars(text: Column | str, chars: str) -> Column:
    """Remove the given characters. For a few, chained replace calls are faster than translate."""
    for char in chars:
        text = replace(text, lit(char))
    return text


def last_word(text: Column | str) -> Column:
    """Return the substring after the last space, or the entire string if there is none."""
    return substring_index(text, " ", -1)


def normalize_name(raw_name: str, renames: Mapping[str, str]) -> str:
    """Normalize a source field name so that it stays stable when the field is renumbered.

    Apply ``renames`` first, then strip trailing digits, remove underscores and lowercase the
    result: ``BouwjaarVoor2000_45`` becomes ``bouwjaarvoor2000``.
    """
    return renames.get(raw_name, raw_name).rstrip(digits).replace("_", "").lower()


def normalize_name_column(raw_name: Column, renames: Mapping[str, str]) -> Column:
    """Apply the rules of :func:`normalize_name` to a column of field names."""
    if renames:
        rename_map = create_map(
            *[lit(name) for pair in renames.items() for name in pair]
        )
        raw_name = coalesce(try_element_at(rename_map, raw_name), raw_name)
    return lower(replace(rtrim(raw_name, lit(digits)), lit("_")))
