"""Mixing sources of text to target weights.

Every source gets a budget of words in proportion to its weight, at most a
fixed number of epochs of its own words. Whole epochs are taken first. The rest
of the budget is filled by weighted sampling without replacement
(Efraimidis-Spirakis): each document draws an exponential key divided by its
quality weight, and documents are taken in key order, leaving out those that no
longer fit the budget; one more document, the best fit, closes the gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quoteflow.llm.ranked import running_totals, uniform
from quoteflow.session import materialize
from quoteflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
LOW_QUALITY = 0.25


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, words: Column) -> Column:
    """1 for texts whose words have 3 to 10 characters on average (as prose has), else ``LOW_QUALITY``."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(mean.between(3, 11), 1.0).otherwise(LOW_QUALITY)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source (``source``, ``source_size``): the ``target`` number of words.

    Sources in code-point order, null last, take the weights in turn and share
    the total size. A target stops at ``max_epochs`` times the source's size,
    and the excess is shared again by weight among the others until no target
    is above its limit. That fixed point is found in one pass: with sources
    sorted by limit per unit of weight, exactly a leading run of them is at its
    limit. There is one row per source here, not per document.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    share = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    limits = sizes.withColumn("weight", share).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = limits.withColumn("rate", left / weight_left).withColumn(
        "full", F.col("rate") * F.col("weight") >= F.col("limit")
    )
    # All sources below their limit share at the rate of the first of them.
    shared_rate = F.min_by(F.when(~F.col("full"), F.col("rate")), F.when(~F.col("full"), F.col("limit") / F.col("weight"))).over(everyone)
    return rated.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(shared_rate * F.col("weight"))
    ).select("source", "source_size", "target")


def mix(documents: DataFrame, id_cols: Sequence[str], text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``id_cols`` and ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    One row per input row. Documents are taken whole. Null and empty texts have size
    0 and are never taken. The same rows give the same mix on every run.
    Texts are read once; afterwards only ids and numbers are shuffled, and a
    source of any size is spread over many tasks.
    """
    text, size = F.col(text_col), word_count(F.col(text_col))
    keys = [F.col(c).alias(f"key{i}") for i, c in enumerate(id_cols)]
    slim = documents.select(*keys, F.col(source_col).alias("source"), size.alias("size"), text.alias("text"))
    # Key order is that of -ln(u) / weight; this maps it onto [0, 1), spread evenly enough for slicing.
    key = -F.log(uniform(F.lit(seed), *(F.col(f"key{i}") for i in range(len(id_cols))), F.col("text")))
    draw = 1 - F.exp(-key * LOW_QUALITY / quality_weight(F.col("text"), F.col("size")))
    slim = materialize(slim.withColumn("draw", draw).drop("text"))
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "target_source")
    placed = running_totals(slim, "source", "draw", "size", "before").join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))
    )
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    placed = placed.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("source_size"))
    placed = materialize(placed.withColumn("whole", F.col("before") + F.col("size") <= F.col("rest")))
    placed = _with_later_fits(placed)
    last = _closing_document(placed)
    closes = F.coalesce(F.col("before") == F.col("closing"), F.lit(False))
    copies = F.col("epochs") + F.when(F.col("whole") | closes, 1).otherwise(0)
    return (
        placed.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .select(
            *(F.col(f"key{i}").alias(c) for i, c in enumerate(id_cols)),
            "source",
            "size",
            "source_size",
            "target",
            F.col("copies").cast("int").alias("copies"),
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        )
    )


def _with_later_fits(placed: DataFrame) -> DataFrame:
    """``placed`` with ``whole`` also true for documents that still fit after one before them did not.

    Each round adds up, in key order, the documents no larger than their
    source's gap and takes them up to the next that does not fit. The gap is
    then smaller than that document, so a few rounds leave none that fits.
    """
    reached = F.coalesce(F.sum(F.when(F.col("whole"), F.col("size"))), F.lit(0))
    gaps = placed.groupBy(F.col("source").alias("gap_source")).agg((F.first("rest") - reached).alias("gap"))
    order = F.col("before") / F.greatest(F.col("source_size"), F.lit(1))
    left_over = placed.where(~F.col("whole") & (F.col("size") > 0)).select("source", order.alias("order"), "before", "size")
    found = None
    while True:
        fitting = left_over.join(gaps, F.col("source").eqNullSafe(F.col("gap_source"))).where("size <= gap").drop("gap_source")
        fitting = materialize(fitting)
        if fitting.isEmpty():
            break
        summed = running_totals(fitting, "source", "order", "size", "earlier")
        summed = materialize(summed.withColumn("fits", F.col("earlier") + F.col("size") <= F.col("gap")))
        taken = summed.where("fits").select(F.col("source").alias("fit_source"), F.col("before").alias("fit"))
        found = taken if found is None else found.union(taken)
        filled = F.sum(F.when(F.col("fits"), F.col("size")))
        gaps = summed.groupBy(F.col("source").alias("gap_source")).agg((F.first("gap") - filled).alias("gap"))
        left_over = summed.where("not fits").select("source", "order", "before", "size")
    if found is None:
        return placed
    same = F.col("source").eqNullSafe(F.col("fit_source")) & (F.col("before") == F.col("fit")) & (F.col("size") > 0)
    joined = placed.join(found, same, "left").withColumn("whole", F.col("whole") | F.col("fit").isNotNull())
    return materialize(joined.drop("fit_source", "fit"))


def _closing_document(placed: DataFrame) -> DataFrame:
    """Per source, the one further document that best closes the gap left by the whole ones, if any does.

    The document is named by its running total, which no other document of
    positive size in the source shares.
    """
    reached = F.coalesce(F.sum(F.when(F.col("whole"), F.col("size"))), F.lit(0))
    gaps = placed.groupBy(F.col("source").alias("last_source")).agg((F.first("rest") - reached).alias("gap"))
    left_over = placed.where(~F.col("whole") & (F.col("size") > 0)).select("source", "size", "before")
    miss = F.abs(F.col("size") - F.col("gap"))
    return (
        left_over.join(gaps, F.col("source").eqNullSafe(F.col("last_source")))
        .where(miss < F.col("gap"))
        .groupBy("last_source")
        .agg(F.min(F.struct(miss.alias("miss"), F.col("before"))).alias("best"))
        .select("last_source", F.col("best.before").alias("closing"))
    )


def mixed(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mix takes it; all columns stay as they are.

    Rows that share an id and a text are interchangeable, so their copies are
    added up and dealt to one of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = documents.select(
        F.struct("*").alias("document"), F.xxhash64("doc_id", text, "source").alias("name"), "text", "source"
    )
    copies = mix(named, ["name"]).where("copies > 0").select("name", "copies")
    copies = copies.groupBy("name").agg(F.sum("copies").cast("int").alias("copies"))
    return (
        named.dropDuplicates(["name"])
        .join(copies, "name")
        .select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document"))
        .select("document.*")
    )


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed by source weights 1, 2, 3 with at most three epochs of any source."""
    return mix(read_table(spark, tables, "documents"), ["doc_id"]).drop("source")
