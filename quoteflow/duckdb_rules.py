"""Building blocks of DuckDB SQL that states what each job returns.

Tests run a job on Spark and the matching ``*_SQL`` constant on DuckDB over
the same Parquet tables, registered as views under their table names, and
compare the two results. The helpers below spell out the value rules of
``quoteflow.functions`` in that dialect.
"""

from __future__ import annotations

from quoteflow.schema import (
    MESSAGE_FIELDS,
    RAW_FIELDS,
    RELATIONAL_COLUMNS,
    RELATIONAL_NUMBER_SOURCES,
    WIDE_DOUBLE_SOURCES,
    WIDE_LONG_SOURCES,
    WIDE_VALUE_COLUMNS,
)


def num(x: str) -> str:
    """Numeric literal to double, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"THEN TRY_CAST(trim({x}, ' \t\n\r\f\v') AS DOUBLE) "
        f"WHEN regexp_full_match({x}, '\\s*[+-]?NaN\\s*') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({x}, '\\s*\\+?Infinity\\s*') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match({x}, '\\s*-Infinity\\s*') THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def long(x: str) -> str:
    """Integer part of digits with an optional fraction, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*([+-]?\\d+)(\\.\\d+)?\\s*$', 1), '') AS BIGINT)"


def padded_date(x: str) -> str:
    """Zero-padded day-first date text to a date, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def flexible_date(x: str) -> str:
    """Day-first date text with optional padding to a date, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def magnitude(x: str) -> str:
    """First run of digits and dots as a double, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '[0-9.]+'), '') AS DOUBLE)"


CHANGE = "'^([-0-9.]+)\\(([-0-9.]+)\\s*%'"


def change_matches(x: str) -> str:
    """Whether the text has the amount(percent %) form."""
    return f"regexp_matches({x}, {CHANGE})"


def change_part(x: str, group: int) -> str:
    """Signed amount (group 1) or percent (group 2) of the change, else NULL."""
    return f"(CASE WHEN {change_matches(x)} THEN {num(f'regexp_extract({x}, {CHANGE}, {group})')} END)"


def field(j: str, name: str) -> str:
    """Member ``name`` of JSON object text ``j`` as text (a number as its literal)."""
    return f"({j}->>'$.\"{name}\"')"


# Every stored message once, its payload as text, and whether that text is one JSON object.
DECODED_MESSAGES = f"""
decoded_text AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value, key,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS t
  FROM topic_messages
),
decoded_valid AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM decoded_text
),
decoded_object AS (
  SELECT *, CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j FROM decoded_valid
),
decoded AS (
  SELECT "partition", "offset", "timestamp", value, key, t,
         j IS NULL AS malformed,
         {", ".join(f"{field('j', n)} AS {n}" for n in MESSAGE_FIELDS)}
  FROM decoded_object
)"""


def wide_select(prefix: str = "") -> str:
    """Select list of the twelve lenient wide columns."""
    cols = [f"{prefix}code AS code", f"{padded_date(prefix + 'Ngay')} AS ngay"]
    typed = {c: num(prefix + s) for c, s in WIDE_DOUBLE_SOURCES.items()}
    typed.update({c: long(prefix + s) for c, s in WIDE_LONG_SOURCES.items()})
    typed["thaydoi"] = magnitude(prefix + "ThayDoi")
    cols += [f"{typed[c]} AS {c}" for c in WIDE_VALUE_COLUMNS]
    return ",\n         ".join(cols)


def strict_reason(prefix: str = "", malformed: str | None = "malformed") -> str:
    """First reason the strict path refuses a row, NULL when accepted."""
    missing = " OR ".join(f"{prefix}{n} IS NULL" for n in MESSAGE_FIELDS)
    bad_number = " OR ".join(f"{num(prefix + s)} IS NULL" for s in RELATIONAL_NUMBER_SOURCES.values())
    ch = prefix + "ThayDoi"
    head = f"WHEN {malformed} THEN 'malformed' " if malformed else ""
    return (
        f"(CASE {head}WHEN {missing} THEN 'missing_field' "
        f"WHEN {flexible_date(prefix + 'Ngay')} IS NULL THEN 'bad_date' "
        f"WHEN {bad_number} THEN 'bad_number' "
        f"WHEN {change_matches(ch)} AND ({change_part(ch, 1)} IS NULL OR {change_part(ch, 2)} IS NULL) "
        "THEN 'bad_change' END)"
    )


def relational_select(prefix: str = "") -> str:
    """Select list of the thirteen strict relational columns."""
    cols = {
        "ngay": flexible_date(prefix + "Ngay"),
        "code": prefix + "code",
        "thay_doi_gia": change_part(prefix + "ThayDoi", 1),
        "thay_doi_phan_tram": change_part(prefix + "ThayDoi", 2),
    }
    cols.update({c: num(prefix + s) for c, s in RELATIONAL_NUMBER_SOURCES.items()})
    return ",\n         ".join(f"{cols[c]} AS {c}" for c in RELATIONAL_COLUMNS)


RAW_LIST = ", ".join(RAW_FIELDS)
