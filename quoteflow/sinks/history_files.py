"""Writing per-symbol history files, replacing only the symbols that changed.

History is written as header CSV files under ``<root>/code=<symbol>/``. The
rows are range-partitioned on (code, line_no) and sorted, so a symbol's lines
are spread over consecutive tasks whose file names sort in line order; a
symbol holding a third of all rows is written by many tasks, not one.

A write never touches the live files while it runs: it writes everything to
``<root>/_staging-<run>/`` first and only then swaps each written symbol's
folder into place, moving the replaced folder to ``<root>/_replaced-<run>/``.
When all are in place that folder is renamed to ``_previous-<run>`` (kept, not
deleted, for the caller to inspect or purge). If the write fails,
the live history is unchanged and the staging folder of this run is removed.
Folders starting with ``_`` are invisible to Spark's file readers. The swap
is atomic per symbol, not across symbols. If a folder cannot be moved into
place, the replaced one is moved back; if the process dies between the two
moves, the next write moves it back before it starts.

``write_symbol_files`` writes the layout that other tools exchange: one flat
``<root>/<code>.csv`` per symbol, each with a header of its own, so that a symbol
whose rows have further fields gets further columns. It swaps files in the same way.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.schema import RAW_FIELDS
from quoteflow.session import Storage

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_history(
    rows: DataFrame,
    root: str,
    rows_per_file: int = 1_000_000,
    partitions: int | None = None,
) -> list[str]:
    """Write (code, line_no, raw fields) rows as the new history of the symbols they hold.

    Symbols absent from ``rows`` keep their files byte for byte. Returns the
    names of the replaced symbol folders.
    """
    spark = rows.sparkSession
    run = uuid.uuid4().hex
    staging = f"{root.rstrip('/')}/_staging-{run}"
    ordered = rows.select("code", "line_no", *RAW_FIELDS)
    ordered = (
        ordered.repartitionByRange(partitions, "code", "line_no")
        if partitions
        else ordered.repartitionByRange("code", "line_no")
    )
    ordered = ordered.sortWithinPartitions("code", "line_no").drop("line_no")
    storage = Storage(spark, staging)
    _finish_swaps(storage, root.rstrip("/"))
    try:
        (
            ordered.write.partitionBy("code")
            .options(**CSV_WRITE_OPTIONS)
            .option("maxRecordsPerFile", rows_per_file)
            .csv(staging)
        )
    except Exception:
        if storage.exists(staging):
            storage.fs.delete(storage.Path(staging), True)
        raise
    folders = [(status.getPath(), status.getPath().getName()) for status in _symbol_folders(storage, staging)]
    return _swap_in(storage, root.rstrip("/"), staging, run, folders)


def csv_cell(text: Column) -> Column:
    """A text as one CSV cell: quoted where needed, an empty text as ``""``, NULL as nothing."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text)


def further_names(rows: DataFrame) -> DataFrame:
    """``code`` and ``names``: the sorted keys of ``extra`` in any of the symbol's rows."""
    names = rows.select("code", F.explode(F.map_keys("extra")).alias("name")).distinct()
    return names.groupBy("code").agg(F.array_sort(F.collect_list("name")).alias("names"))


def write_symbol_files(rows: DataFrame, root: str, names: DataFrame | None = None) -> list[str]:
    """Write (code, line_no, raw fields, extra) rows as one header CSV per symbol, ``<root>/<code>.csv``.

    A symbol's header lists the raw fields and its ``names`` (by default those
    in its rows' ``extra``); rows without one of them get an empty cell.
    Symbols absent from ``rows`` keep their files byte for byte. Returns the names
    of the written files. A symbol's lines are sorted and written by one task,
    as they end up in one file; ``write_history`` has no such limit. ``rows`` is
    read more than once: pass a stored table.
    """
    spark = rows.sparkSession
    root, run = root.rstrip("/"), uuid.uuid4().hex
    staging = f"{root}/_staging-{run}"
    names = further_names(rows) if names is None else names
    further = F.coalesce("names", F.array().cast("array<string>"))

    def line(*cells: Column) -> Column:
        return F.concat_ws(",", *cells).alias("value")

    cells = F.transform(further, lambda name: csv_cell(F.try_element_at("extra", name)))
    lines = rows.join(names, "code", "left").select(
        "code", "line_no", line(*[csv_cell(F.col(name)) for name in RAW_FIELDS], cells)
    )
    headers = rows.select("code").distinct().join(names, "code", "left").select(
        "code", F.lit(0).alias("line_no"), line(*map(F.lit, RAW_FIELDS), F.transform(further, csv_cell))
    )
    # A code that cannot be null keeps Spark from sorting the written rows again by code alone.
    ordered = headers.union(lines).withColumn("code", F.coalesce("code", F.lit("")))
    ordered = ordered.repartition("code").sortWithinPartitions("code", "line_no").drop("line_no")
    storage = Storage(spark, staging)
    _finish_swaps(storage, root)
    try:
        ordered.write.partitionBy("code").text(staging)
    except Exception:
        if storage.exists(staging):
            storage.fs.delete(storage.Path(staging), True)
        raise
    files = []
    for folder in _symbol_folders(storage, staging):
        (part,) = storage.children(folder.getPath().toString())
        symbol = unquote(folder.getPath().getName().removeprefix("code="))
        if "/" in symbol:
            raise ValueError(f"no file can be named after the symbol {symbol!r}")
        files.append((part.getPath(), f"{symbol}.csv"))
    return _swap_in(storage, root, staging, run, files)


def _symbol_folders(storage: Storage, staging: str) -> list:
    return [s for s in storage.children(staging) if s.isDirectory() and s.getPath().getName().startswith("code=")]


def _move_back(storage: Storage, replaced, live) -> None:
    if storage.fs.exists(replaced) and not storage.fs.exists(live):
        storage.fs.rename(replaced, live)


def _finish_swaps(storage: Storage, root: str) -> None:
    """Move back symbols that an interrupted write had moved aside and not replaced, the latest first.

    Finished writes and those undone here no longer count, so that a symbol
    removed on purpose later on stays away.
    """
    moved_aside = [s for s in storage.children(root) if s.getPath().getName().startswith("_replaced-")]
    for folder in sorted(moved_aside, key=lambda s: s.getModificationTime(), reverse=True):
        for status in storage.children(folder.getPath().toString()):
            _move_back(storage, status.getPath(), storage.Path(root, status.getPath().getName()))
        _close_run(storage, folder.getPath())


def _close_run(storage: Storage, replaced) -> None:
    if storage.fs.exists(replaced):
        storage.fs.rename(replaced, storage.Path(replaced.getParent(), replaced.getName().replace("_replaced-", "_previous-")))


def _swap_in(storage: Storage, root: str, staging: str, run: str, staged: list) -> list[str]:
    fs, Path = storage.fs, storage.Path
    replaced_root = Path(f"{root}/_replaced-{run}")
    swapped = []
    for source, name in staged:
        live = Path(root, name)
        if fs.exists(live):
            fs.mkdirs(replaced_root)
            if not fs.rename(live, Path(replaced_root, name)):
                raise OSError(f"could not move aside {live}")
        try:
            moved = fs.rename(source, live)
        except Exception:
            _move_back(storage, Path(replaced_root, name), live)
            raise
        if not moved:
            _move_back(storage, Path(replaced_root, name), live)
            raise OSError(f"could not move {source} into place")
        swapped.append(name)
    fs.delete(Path(staging), True)
    _close_run(storage, replaced_root)
    return swapped
