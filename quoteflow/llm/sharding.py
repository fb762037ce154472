"""Spreading documents over shards that are arranged in regions and racks.

A document descends a tree: at each level every child draws an exponential
number from a hash of the document's key and the child's name, divided by the
child's weight, and the smallest draw wins. A child therefore receives its
weight's share, and a changed weight moves documents only into or out of the
subtree it belongs to. Adding a region moves documents only into that region.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.ranked import running_totals, uniform
from quoteflow.session import materialize
from quoteflow.sources.tables import read_table


class Shard(NamedTuple):
    """One leaf of the tree; ``weight`` is its share relative to the other shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` equal shards, filling racks and regions in order.

    When all regions are full, one more shard opens a new region, so it only
    takes documents and no other shard gains any.
    """
    return [
        Shard(n, f"region{n // (per_rack * racks_per_region)}", f"rack{n // per_rack}") for n in range(shards)
    ]


def _levels(tree: Sequence[Shard]) -> list[dict[str, dict[str, float]]]:
    """Per level: parent name -> child name -> weight of everything below the child."""
    levels = [defaultdict(lambda: defaultdict(float)) for _ in range(3)]
    for shard in tree:
        path = ["", shard.region, f"{shard.region}/{shard.rack}", str(shard.number)]
        for level, (parent, child) in enumerate(zip(path, path[1:])):
            levels[level][parent][child] += shard.weight
    return levels


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number for ``key``: only the key and the tree decide. A null key is a key like any other.

    Shards of weight 0 receive nothing; a tree needs one positive weight.
    """
    if not any(shard.weight > 0 for shard in tree):
        raise ValueError("no shard has a positive weight")
    node = F.lit("")
    for level in _levels(tree):
        children = F.create_map(
            *(
                part
                for parent, below in level.items()
                for part in (
                    F.lit(parent),
                    F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in below.items() if w > 0)),
                )
                if any(w > 0 for w in below.values())
            )
        )
        draws = F.transform(
            children[node],
            lambda child: F.struct(
                (-F.log(uniform(key, child["name"])) / child["weight"]).alias("draw"), child["name"].alias("name")
            ),
        )
        node = F.array_min(draws)["name"]
    return node.cast("int")


def place_in_shards(
    documents: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its size, checksum, shard, and gapless position (``slot``) in the shard.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing (a null text
    has no bytes); ``grown_shard`` is where the document goes under ``grown``.
    Repeated rows each get a slot of their own. Only ids and numbers are
    shuffled, and a shard's slots are counted slice by slice, so neither the
    number of shards nor a popular id limits how far the work spreads.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    placed = materialize(
        documents.select(
            key.alias("doc_id"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, grown).alias("grown_shard"),
            uniform(F.lit("slot"), key, text).alias("draw"),
            F.lit(1).alias("one"),
        )
    )
    return running_totals(placed, "shard", "draw", "one", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents over 40 equal shards, and where they would go with a 41st."""
    return place_in_shards(read_table(spark, tables, "documents"), even_tree(40), even_tree(41))
