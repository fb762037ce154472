"""Reading header CSV files of per-symbol history.

The history location holds one folder per symbol, ``code=<symbol>``, with
one or more header CSV files whose names sort in line order (as written by
``quoteflow.sinks.history_files``). Reading binds each cell to a column by
the *file's own header*, not by position, and numbers the data lines of each
symbol from 1 in file order.

How line numbers are found without a task per symbol: quoted line breaks
make a CSV file unsplittable, so each file is read whole by one task and its
rows get consecutive ``monotonically_increasing_id`` values. One small
aggregation gives each file its first id, its line count and its header
row; a running sum over the few files of a symbol gives each file's first
line number. That per-file table has one row per file, like the listing that
the driver holds anyway. It is broadcast, and the lines stay where they are read.

Cell conventions: an empty quoted cell (``""``) is the empty string, an
empty unquoted cell or a missing trailing cell is NULL; doubled quotes,
commas, line breaks and Unicode inside quoted cells survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schema import RAW_FIELDS
from quoteflow.session import Storage

# Text read as NULL: a value no history cell holds, so that only unquoted empty
# cells and missing trailing cells become NULL while "" stays the empty string.
NULL_SENTINEL = "\u0000quoteflow-null\u0000"

CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_header_csv(
    spark: SparkSession,
    root: str,
    fields: Sequence[str] = tuple(RAW_FIELDS),
    symbol_from: str = "folder",
    further: bool = False,
    unquoted_empty: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of every symbol's CSV files under ``root``, cells bound by header name.

    The symbol comes from the ``code=<symbol>`` folder of each file
    (``symbol_from="folder"``, as this library writes history) or from a flat
    file name ``<symbol>.csv`` (``symbol_from="file_name"``, one file per
    symbol). Output: ``code``, ``line_no`` (1-based within the symbol, in
    file-name then line order) and one string column per name in ``fields``.
    A file whose header lacks one of ``fields`` fails the read. Headers may
    list any further columns; with ``further`` they are given as ``extra``, a
    map from each such name to the line's cell, otherwise they are ignored.
    Files of tools that leave empty texts unquoted are read with
    ``unquoted_empty=""``: empty and missing cells then give that text instead
    of NULL. With ``symbols``, only their folders are opened. An absent ``root`` gives an empty result; any other read error fails.
    """
    if symbol_from not in ("folder", "file_name"):
        raise ValueError("symbol_from is 'folder' or 'file_name'")
    fields = list(fields)
    out_schema = T.StructType(
        [T.StructField("code", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField("extra", T.MapType(T.StringType(), T.StringType()))] * further
    )
    if not Storage(spark, root).exists(root):
        return spark.createDataFrame([], out_schema)

    if symbols is not None and symbol_from != "folder":
        raise ValueError("symbols can be chosen where each has a folder")
    width = _widest_header(spark, root, fields, symbols)
    if symbol_from == "folder":
        raw = spark.read.schema(positional_schema(width)).options(**CSV_READ_OPTIONS).csv(root)
        raw = raw if symbols is None else raw.where(F.col("code").isin(*symbols))
    else:
        cells = T.StructType(positional_schema(width).fields[:-1])
        # The name is percent-encoded, but a plus sign stands for itself.
        file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        raw = (
            spark.read.schema(cells)
            .options(**CSV_READ_OPTIONS)
            .option("pathGlobFilter", "*.csv")
            .csv(root)
            .withColumn("code", F.regexp_extract(file_name, r"^(.*)\.csv$", 1))
        )
    rows = bind_by_header(raw, fields, further)
    return rows if unquoted_empty is None else rows.fillna(unquoted_empty, fields)


def _widest_header(spark: SparkSession, root: str, fields: Sequence[str], symbols: Sequence[str] | None) -> int:
    """At most this many cells stand in any header line under ``root`` (a line that names every field)."""
    lines = spark.read.text(root)
    if symbols is not None:
        lines = lines.where(F.col("code").isin(*symbols))
    for name in fields:
        lines = lines.where(F.col("value").contains(name))
    cells = F.length("value") - F.length(F.replace("value", F.lit(","))) + 1
    return max(len(fields), lines.agg(F.max(cells)).first()[0] or 0)


def positional_schema(width: int) -> T.StructType:
    """``c0 .. c<width-1>`` text cells plus the ``code`` folder column."""
    return T.StructType(
        [T.StructField(f"c{i}", T.StringType()) for i in range(width)] + [T.StructField("code", T.StringType())]
    )


def bind_by_header(raw: DataFrame, fields: Sequence[str] = tuple(RAW_FIELDS), further: bool = False) -> DataFrame:
    """Bind positional CSV rows (header rows included) to ``fields`` by each file's header.

    ``raw`` is a bounded read with ``positional_schema`` and ``CSV_READ_OPTIONS``
    (for a stream, one micro-batch). Output: code, line_no, ``fields`` and, with
    ``further``, the cells of all other header names but ``code`` as the map ``extra``.
    """
    fields = list(fields)
    cells = [c for c in raw.columns if c.startswith("c") and c[1:].isdigit()]
    lines = raw.select(
        "code",
        F.array(*cells).alias("__cells"),
        F.col("_metadata.file_path").alias("__file"),
        F.monotonically_increasing_id().alias("__id"),
    )

    # Only lines that may be a header take their cells along; a header without the first field fails below.
    header = F.when(F.array_contains("__cells", fields[0]), F.col("__cells")) if fields else F.col("__cells")
    files = lines.groupBy("__file", "code").agg(
        F.min("__id").alias("__first"),
        (F.count(F.lit(1)) - 1).alias("__data_lines"),
        F.min_by(header, "__id").alias("__header"),
    )
    earlier = Window.partitionBy("code").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__lines_before", F.coalesce(F.sum("__data_lines").over(earlier), F.lit(0)))
    positions = []
    for name in fields:
        pos = F.coalesce(F.array_position(F.col("__header"), F.lit(name)), F.lit(0))
        failure = F.raise_error(F.concat(F.lit(f"CSV header lacks field {name}: "), F.col("__file")))
        positions.append(F.when(pos == 0, failure).otherwise(pos).cast("int").alias(f"__pos_{name}"))
    files = files.select("__file", "__first", "__lines_before", *positions, *["__header"] * further)

    # Left to itself, Spark may take the lines for the smaller side: wide schemas make it underrate them.
    data = lines.join(F.broadcast(files), "__file").where(F.col("__id") > F.col("__first"))
    named = F.zip_with("__header", "__cells", lambda name, cell: F.struct(name.alias("name"), cell.alias("cell")))
    others = F.filter(named, lambda c: c["name"].isNotNull() & ~c["name"].isin([*fields, "code"]))
    return data.select(
        "code",
        (F.col("__lines_before") + F.col("__id") - F.col("__first")).cast("long").alias("line_no"),
        *[F.element_at(F.col("__cells"), F.col(f"__pos_{name}")).alias(name) for name in fields],
        *[F.map_from_entries(others).alias("extra")] * further,
    )


def read_history(spark: SparkSession, root: str, symbol_from: str = "folder", **options) -> DataFrame:
    """All symbols' stored history as one all-text table: (code, line_no, raw fields).

    ``options`` are those of ``read_header_csv``.
    """
    return read_header_csv(spark, root, RAW_FIELDS, symbol_from=symbol_from, **options)
