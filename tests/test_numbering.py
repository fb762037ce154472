"""Bucketed numbering within groups against a brute-force numbering."""

from __future__ import annotations

import random

from quoteflow.operators.history import number_within


def test_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for code, n in [("HOT", 3000), ("A", 5), ("B", 1)]:
        for src in (0, 1):
            positions = rnd.sample(range(1, 10 * n + 1), n)
            rows += [(code, src, p) for p in positions]
    df = spark.createDataFrame(rows, "code string, src int, ord long")
    out = number_within(df, "code", ["src", "ord"], "n", rows_per_bucket=97)
    got = {(r["code"], r["src"], r["ord"]): r["n"] for r in out.collect()}
    expected = {}
    for code in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == code), key=lambda r: (r[1], r[2]))
        expected.update({r: i for i, r in enumerate(ordered, start=1)})
    assert got == expected
