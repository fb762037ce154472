"""History CSV folders: exact round trips, header binding, staged replacement."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest

from quoteflow.schema import RAW_FIELDS
from quoteflow.sinks.history_files import write_history
from quoteflow.sources.history_files import CSV_READ_OPTIONS, bind_by_header, positional_schema, read_header_csv, read_history

SCHEMA = "code string, line_no bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


def row(code, line, ngay, *rest):
    cells = [ngay, *rest] + [None] * (len(RAW_FIELDS) - 1 - len(rest))
    return (code, line, *cells)


# Made-up history lines with awkward cells.
AWKWARD = [
    row("AAA", 1, "05/01/2024", "23.0", "", "N/A"),
    row("AAA", 2, "06/01/2024", 'say "hi"', "a,b", "line\nbreak"),
    row("AAA", 3, " 07/01/2024 ", "Ngân hàng", "1,234,000", "+0.5(0.4 %)"),
    row("AAA", 4, None, None, ""),
    row("BBB", 1, "2024-01-05", "12"),
]


def folder_digest(path):
    h = hashlib.sha256()
    for f in sorted(glob.glob(f"{path}/**", recursive=True)):
        if os.path.isfile(f):
            h.update(f.encode())
            h.update(open(f, "rb").read())
    return h.hexdigest()


def test_round_trip_is_exact(spark, scratch_dir):
    rows = spark.createDataFrame(AWKWARD, SCHEMA)
    write_history(rows, f"{scratch_dir}/h")
    back = sorted(map(tuple, read_history(spark, f"{scratch_dir}/h").collect()), key=lambda r: (r[0], r[1]))
    assert back == sorted(AWKWARD, key=lambda r: (r[0], r[1]))


def test_many_files_per_symbol_keep_line_order(spark, scratch_dir):
    rows = [row("AAA", i, f"d{i}") for i in range(1, 501)]
    write_history(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/h", rows_per_file=37, partitions=6)
    assert len(glob.glob(f"{scratch_dir}/h/code=AAA/*.csv")) > 6
    back = {r["line_no"]: r["Ngay"] for r in read_history(spark, f"{scratch_dir}/h").collect()}
    assert back == {i: f"d{i}" for i in range(1, 501)}


def test_absent_location_is_empty(spark, scratch_dir):
    assert read_history(spark, f"{scratch_dir}/nothing").count() == 0


def test_binds_by_header_name(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/c/code=AAA")
    order = list(reversed(RAW_FIELDS))
    with open(f"{scratch_dir}/c/code=AAA/a.csv", "w") as f:
        f.write(",".join(order) + "\n")
        f.write(",".join(f"v-{n}" for n in order) + "\n")
    out = read_header_csv(spark, f"{scratch_dir}/c").collect()[0]
    assert all(out[n] == f"v-{n}" for n in RAW_FIELDS) and out["line_no"] == 1


def test_header_missing_a_field_fails(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/c/code=AAA")
    with open(f"{scratch_dir}/c/code=AAA/a.csv", "w") as f:
        f.write(",".join(RAW_FIELDS[:-1]) + "\n" + ",".join("x" * 10) + "\n")
    with pytest.raises(Exception, match="lacks field GiaThapNhat"):
        read_header_csv(spark, f"{scratch_dir}/c").collect()


def test_rewrite_leaves_other_symbols_untouched(spark, scratch_dir):
    root = f"{scratch_dir}/h"
    write_history(spark.createDataFrame(AWKWARD, SCHEMA), root)
    before = folder_digest(f"{root}/code=BBB")
    swapped = write_history(spark.createDataFrame([row("AAA", 1, "08/01/2024")], SCHEMA), root)
    assert swapped == ["code=AAA"]
    assert folder_digest(f"{root}/code=BBB") == before
    back = sorted((r["code"], r["Ngay"]) for r in read_history(spark, root).collect())
    assert back == [("AAA", "08/01/2024"), ("BBB", "2024-01-05")]


def test_failed_write_keeps_history(spark, scratch_dir):
    from pyspark.sql import functions as F

    root = f"{scratch_dir}/h"
    write_history(spark.createDataFrame(AWKWARD, SCHEMA), root)
    before = folder_digest(root)
    broken = spark.createDataFrame([row("AAA", 1, "x")], SCHEMA).withColumn(
        "Ngay", F.raise_error(F.lit("disk full (made up for the test)"))
    )
    with pytest.raises(Exception):
        write_history(broken, root)
    assert folder_digest(root) == before
    assert read_history(spark, root).count() == len(AWKWARD)


def test_flat_symbol_files(spark, scratch_dir):
    import csv

    os.makedirs(f"{scratch_dir}/flat")
    for code, days in {"AAA": ["05/01/2024", "06/01/2024"], "BB.X": ["07/01/2024"]}.items():
        with open(f"{scratch_dir}/flat/{code}.csv", "w", newline="") as f:
            w = csv.writer(f)
            w.writerow(["code", *RAW_FIELDS])  # files that also carry the symbol as a column
            for day in days:
                w.writerow([code, day, "1.5", *["x"] * (len(RAW_FIELDS) - 2)])
    rows = sorted((r["code"], r["line_no"], r["Ngay"]) for r in read_history(spark, f"{scratch_dir}/flat", "file_name").collect())
    assert rows == [("AAA", 1, "05/01/2024"), ("AAA", 2, "06/01/2024"), ("BB.X", 1, "07/01/2024")]


def test_lines_of_wide_schemas_are_never_broadcast(spark, scratch_dir):
    write_history(spark.createDataFrame(AWKWARD, SCHEMA), scratch_dir)
    raw = spark.read.schema(positional_schema(211)).options(**CSV_READ_OPTIONS).csv(scratch_dir)
    rows = bind_by_header(raw)
    assert sorted(map(str, rows.collect())) == sorted(map(str, read_history(spark, scratch_dir).collect()))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
