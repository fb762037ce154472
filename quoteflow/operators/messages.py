"""Topic messages: decoding, lenient wide typing and strict relational typing.

A message is identified by (partition, offset). The stored topic may hold a
record more than once; such copies are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions import (
    change_amount,
    change_magnitude,
    change_matches,
    change_percent,
    flexible_date,
    lenient_long,
    numeric_double,
    padded_date,
    payload_text,
    quoted_numbers,
)
from quoteflow.schema import (
    MESSAGE_FIELDS,
    MESSAGE_ID,
    RELATIONAL_COLUMNS,
    RELATIONAL_NUMBER_SOURCES,
    WIDE_COLUMNS,
    WIDE_DOUBLE_SOURCES,
    WIDE_LONG_SOURCES,
)

# Messages are parsed inside a list whose last element is this one, so that text
# after the message's own value cannot go unseen.
_LAST = "__last"
_LISTED_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(n, T.StringType()) for n in [*MESSAGE_FIELDS, _LAST]])
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LISTED, _PAYLOAD = "__listed", "__payload"
# Found in every text that gives a member as a bare number, whose digits are then kept as written.
BARE_NUMBER = r":\s*+-?[0-9]"

# Reasons the strict path refuses a message, in the order they are checked.
REJECT_REASONS = ("malformed", "missing_field", "bad_date", "bad_number", "bad_change")


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column evaluated once before any later filter.

    Catalyst pushes a filter on a computed column below the projection that
    computes it and substitutes the expression, so a regex or date parse
    would run once in the filter and again in the projection. Passing the
    row through a one-element ``inline`` (a Generate) stops that pushdown:
    later filters read the computed values instead of recomputing them.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Copies of a record are identical rows, so a whole-row ``distinct`` keeps
    exactly one row per message position. Unlike a dedup on the id alone it
    plans as a hash aggregate with map-side combining.
    """
    return df.distinct()


def with_payload(topic: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each message value once; keep ``keep`` columns and the raw fields.

    Adds ``malformed``: the value is NULL or its text is not exactly one JSON
    object (truncated, an array, a scalar, empty). The twelve fields are NULL
    for a malformed message. Only members of the object itself count, not those
    of objects inside it.

    The parsed list is produced by a one-element ``explode``. Later filters
    on the fields (such as the key filter) cannot be pushed below a Generate,
    so the optimizer does not copy ``from_json`` into them: every message is
    parsed exactly once, which is the dominant cost of all topic jobs.
    """
    text = payload_text("value")
    exact = F.when(text.rlike(BARE_NUMBER), quoted_numbers(text)).otherwise(text)
    listed = F.from_json(F.concat(F.lit("["), exact, F.lit(f',{{"{_LAST}":""}}]')), _LISTED_SCHEMA, _STRICT)
    parsed = topic.select(*keep, F.explode(F.array(listed)).alias(_LISTED))
    whole = (F.size(_LISTED) == 2) & F.get(_LISTED, F.lit(1))[_LAST].isNotNull()
    payload = parsed.select(*keep, F.when(whole, F.get(_LISTED, F.lit(0))).alias(_PAYLOAD))
    fields = F.col(_PAYLOAD)
    return payload.select(*keep, fields.isNull().alias("malformed"), *[fields[n].alias(n) for n in MESSAGE_FIELDS])


def wide_columns() -> list[Column]:
    """The twelve lenient wide columns, read from the raw field columns."""
    cols = {
        "code": F.col("code"),
        "ngay": padded_date("Ngay"),
        "thaydoi": change_magnitude("ThayDoi"),
    }
    cols.update({c: numeric_double(src) for c, src in WIDE_DOUBLE_SOURCES.items()})
    cols.update({c: lenient_long(src) for c, src in WIDE_LONG_SOURCES.items()})
    return [cols[c].alias(c) for c in WIDE_COLUMNS]


def typed_wide(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message typed leniently into the wide columns; bad values become NULL.

    The date must be zero-padded ``dd/mm/yyyy``; prices and values are
    doubles; volumes are 64-bit integers with any fraction dropped; the change
    is kept as its unsigned magnitude. Malformed messages give a row of NULLs.
    Output: ``partition, offset`` (plus ``keep``) and the wide columns, one
    row per message position as read (copies are not removed here).
    """
    return wide_from_decoded(with_payload(topic, [*MESSAGE_ID, *keep]), keep)


def wide_from_decoded(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``typed_wide`` on messages already decoded by ``with_payload``."""
    return decoded.select(*MESSAGE_ID, *keep, *wide_columns())


def key_filter(wide: DataFrame) -> DataFrame:
    """Rows that have both a symbol and a parsed trading date.

    An empty or blank symbol passes; a missing symbol, an unreadable date and
    malformed payloads are dropped.
    """
    return wide.where(F.col("code").isNotNull() & F.col("ngay").isNotNull())


def relational_columns() -> list[Column]:
    """The thirteen strict relational columns, read from the raw field columns."""
    cols = {
        "ngay": flexible_date("Ngay"),
        "code": F.col("code"),
        "thay_doi_gia": change_amount("ThayDoi"),
        "thay_doi_phan_tram": change_percent("ThayDoi"),
    }
    cols.update({c: numeric_double(src) for c, src in RELATIONAL_NUMBER_SOURCES.items()})
    return [cols[c].alias(c) for c in RELATIONAL_COLUMNS]


def validated(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages typed strictly, with ``reason`` (NULL when accepted).

    Output: ``partition, offset``, ``keep``, the relational columns and
    ``reason``. Each field is read once: the reason is derived from the typed
    values (a NULL number means the text was not a numeric literal), not by
    reading the texts a second time.
    """
    return validated_from_decoded(with_payload(topic, [*MESSAGE_ID, *keep]), keep)


def validated_from_decoded(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``validated`` on messages already decoded by ``with_payload``."""
    missing = None
    for name in MESSAGE_FIELDS:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    typed = computed_once(
        decoded.select(
            *MESSAGE_ID,
            *keep,
            "malformed",
            missing.alias("__missing"),
            change_matches("ThayDoi").alias("__change_form"),
            *relational_columns(),
        )
    )
    bad_number = None
    for c in RELATIONAL_NUMBER_SOURCES:
        cond = F.col(c).isNull()
        bad_number = cond if bad_number is None else (bad_number | cond)
    bad_change = F.col("__change_form") & (F.col("thay_doi_gia").isNull() | F.col("thay_doi_phan_tram").isNull())
    checks = [F.col("malformed"), F.col("__missing"), F.col("ngay").isNull(), bad_number, bad_change]
    reason = F.when(checks[0], F.lit(REJECT_REASONS[0]))
    for check, name in zip(checks[1:], REJECT_REASONS[1:]):
        reason = reason.when(check, F.lit(name))
    return typed.select(*MESSAGE_ID, *keep, *RELATIONAL_COLUMNS, reason.alias("reason"))


def typed_relational(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows of ``validated`` output: the relational columns."""
    return checked.where(F.col("reason").isNull()).select(*MESSAGE_ID, *keep, *RELATIONAL_COLUMNS)
