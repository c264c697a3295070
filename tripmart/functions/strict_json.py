"""JSON text that must be one value and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPENING = {"OBJECT": "{", "ARRAY": "["}


def _followed_by_hash(text: Column) -> Column:
    """The text and its own hash as the elements of one parsed array."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _is_one_value(text: Column) -> Column:
    """True when the hash is the second element: the text then fills the first, with nothing before or after it."""
    return F.try_variant_get(_followed_by_hash(text), "$[1]", "bigint") == F.xxhash64(text)


def strict_json(text: Column) -> Column:
    """The text as a variant; NULL unless it is exactly one JSON value.

    White space around the value is allowed, text after it is not. An object
    that repeats a key has no single meaning and gives NULL too. Spark's parser
    stops after the first value, so the text is parsed once, in an array that
    must go on with the text's own hash.
    """
    return F.when(_is_one_value(text), F.try_variant_get(_followed_by_hash(text), "$[0]", "variant"))


def is_json(text: Column, kind: str) -> Column:
    """True when the text is exactly one JSON value of ``kind`` (``OBJECT`` or ``ARRAY``), never NULL."""
    opens = F.ltrim(text, F.lit(" \t\r\n")).startswith(OPENING[kind])
    return F.coalesce(opens & _is_one_value(text), F.lit(False))


def is_blank(text: Column) -> Column:
    """True when the text holds white space only."""
    return text.rlike(r"^\s*$")
