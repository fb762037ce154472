"""Column expressions for quote fields.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so it runs inside whole-stage code generation and works
the same on batch and streaming DataFrames.
"""

from quoteflow.functions.change import change_amount, change_magnitude, change_matches, change_percent
from quoteflow.functions.dates import flexible_date, padded_date
from quoteflow.functions.numbers import finite, lenient_long, numeric_double
from quoteflow.functions.payload import (
    decode_payload,
    encode_payload,
    is_json_object,
    payload_text,
    quoted_numbers,
)

__all__ = [
    "change_amount",
    "change_magnitude",
    "change_matches",
    "change_percent",
    "decode_payload",
    "encode_payload",
    "finite",
    "flexible_date",
    "is_json_object",
    "lenient_long",
    "numeric_double",
    "padded_date",
    "payload_text",
    "quoted_numbers",
]
