"""Message payloads: UTF-8 bytes holding one flat JSON object of strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions._util import as_column
from quoteflow.schema import MESSAGE_SCHEMA

# Anything but a number, strings as a whole, then a number up to where its value ends.
_NUMBER_AFTER_OTHER_TEXT = (
    r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'''
    r'''(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}\]]|$)'''
)


def payload_text(c: Column | str) -> Column:
    """Message bytes decoded as UTF-8 text; NULL stays NULL."""
    return as_column(c).cast("string")


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object (not an array, a scalar, truncated or empty)."""
    return F.json_object_keys(as_column(text)).isNotNull()


def quoted_numbers(text: Column | str) -> Column:
    """The same JSON text with every bare number written as a string of its digits.

    JSON readers turn 23.50 into 23.5 and 1e3 into 1000.0; as strings, numbers
    arrive as they were sent. Matches follow one another from the start of the
    text and pass over whole strings, so digits inside strings are left alone.
    """
    return F.regexp_replace(as_column(text), F.lit(_NUMBER_AFTER_OTHER_TEXT), F.lit('$1"$2"'))


def decode_payload(text: Column | str, schema=MESSAGE_SCHEMA) -> Column:
    """Struct of the named members of a JSON object, each as text.

    Member names match case-sensitively and other members are ignored. A JSON
    string gives its text, a number or boolean its literal, and an absent
    member or JSON null gives NULL.
    """
    return F.from_json(as_column(text), schema)


def encode_payload(fields: Mapping[str, Column | str]) -> Column:
    """One flat JSON object of strings; a NULL field is written as the empty string."""
    return F.to_json(
        F.struct(*[F.coalesce(as_column(c).cast("string"), F.lit("")).alias(name) for name, c in fields.items()])
    )
