"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At every level the row draws one number per child from a hash of its key and the child's name,
scaled by the child's weight, and follows the smallest. A child's share is its weight over the sum
of its siblings'. Changing weights below one node moves rows into or out of that subtree only. Each
added shard therefore opens a region of its own: it takes rows into itself and moves no others.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.frames import documents, numbered, stored

SHARDS_IN_RACK = 2
RACKS_IN_REGION = 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Racks and regions weigh as much as the shards below them."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Equal shards that fill racks of two and regions of two racks in order."""
    in_region = SHARDS_IN_RACK * RACKS_IN_REGION
    return [Shard(i, f"region-{i // in_region}", f"rack-{i // SHARDS_IN_RACK}") for i in range(shards)]


def with_added_shards(tree: list[Shard], count: int = 1, weight: float = 1.0) -> list[Shard]:
    """The tree with more shards, numbered on from its last, each in a new region.

    Adding shards one after another gives the same tree as adding them at once.
    """
    first = max((shard.number for shard in tree), default=-1) + 1
    return tree + [Shard(n, f"added-region-{n}", f"added-rack-{n}", weight) for n in range(first, first + count)]


def draw(key: Column, children: dict[str, float]) -> Column:
    """The child that a key falls to, each with a chance in proportion to its weight."""
    def distance(name: str, weight: float) -> Column:
        # Exponential with the weight as its rate: the smallest of several is each one's in proportion.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
        return -F.log(unit) / F.lit(weight)

    chances = [F.struct(distance(name, weight).alias("distance"), F.lit(name).alias("name"))
               for name, weight in sorted(children.items())]
    return F.array_min(F.array(*chances))["name"]


def place(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that a key belongs to. Equal keys, null too, share a shard.

    Shards of weight 0 are drained and get nothing, and so do racks and regions without other shards.
    """
    levels: dict[str, dict[str, dict[str, float]]] = defaultdict(lambda: defaultdict(dict))
    for shard in tree:
        if shard.weight > 0:
            levels[shard.region][shard.rack][str(shard.number)] = shard.weight
    if not levels:
        raise ValueError("a tree needs a shard with a weight above 0")
    weight = {region: sum(sum(r.values()) for r in racks.values()) for region, racks in levels.items()}

    def descend(chosen: Column, branches: dict[str, Column]) -> Column:
        first, *rest = branches.items()
        if not rest:
            return first[1]
        picked = F.when(chosen == first[0], first[1])
        for name, below in rest:
            picked = picked.when(chosen == name, below)
        return picked

    by_region = {}
    for region, racks in levels.items():
        leaves = {rack: draw(key, shards) for rack, shards in racks.items()}
        by_region[region] = descend(draw(key, {rack: sum(s.values()) for rack, s in racks.items()}), leaves)
    return descend(draw(key, weight), by_region).cast("int")


def shard_rows(rows: DataFrame, key: str, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Add ``shard``, ``slot`` (place within the shard, from 0 without gaps) and ``grown_shard``.

    The key and the tree alone decide the shard; repeated keys stand side by side in one shard.
    Columns of these names in the input are replaced.
    """
    bare = rows.drop("shard", "slot", "grown_shard")
    placed = stored(bare.withColumns({"shard": place(F.col(key), tree), "grown_shard": place(F.col(key), grown)}),
                    "sharding")
    return numbered(placed, ["shard"], [key, *(c for c in bare.columns if c != key)], "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards and show where each would be with one shard more.

    Columns: doc_id, size (UTF-8 bytes and 1), text_crc32 (0 for a null text), law, shard, slot,
    grown_shard. The law is ``key``: the document's id and the number of shards decide its place.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    tree = even_tree(shards)
    dealt = shard_rows(rows, "doc_id", tree, with_added_shards(tree))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
