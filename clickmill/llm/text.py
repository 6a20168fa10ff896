"""Column expressions for text and binary data."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element.

    Aggregating an empty array passes the initial value straight to the finish function, without wrapping it in an
    array or copying the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts do not validate or modify any bytes."""
    return concat_ws("", chunks.cast("array<string>")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(or_empty(text), "\n")
