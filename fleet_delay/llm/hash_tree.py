"""Assignment of rows to shards by a tree of weighted hash draws.

Shards stand in racks, racks in regions.  A row's key draws a region, then a
rack in it, then a shard in that.  A draw gives each candidate the cost
-ln(u) / weight, u being a hash of key and candidate, and takes the cheapest.
When a weight changes, only rows that enter or leave the subtrees with changed
weights move.  A shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
# Rows of a shard are numbered in this many hash slices, each on its own.
SLICES = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; a larger weight takes proportionally more rows."""

    number: int
    rack: str
    region: str
    weight: float = 1.0


def regular_tree(shards: int) -> list[Shard]:
    """Equal shards that fill racks and regions in turn."""
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    return [
        Shard(number=n, rack=f"rack {n // SHARDS_PER_RACK}", region=f"region {n // per_region}")
        for n in range(shards)
    ]


def _cost(key: Column, name: str, weight: float) -> Column:
    # 52 bits of the hash as a number between 0 and 1, both excluded.
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(weight)


def _draw(key: Column, weights: dict[str, float], outcome: dict[str, Column]) -> Column:
    """The outcome of the candidate with the smallest cost."""
    names = sorted(weights)
    if len(names) == 1:
        return outcome[names[0]]
    choice = F.least(*[F.struct(_cost(key, n, weights[n]).alias("c"), F.lit(k).alias("k")) for k, n in enumerate(names)])
    # Wrapped in an array so that the draw is made once however many branches follow.
    return F.transform(
        F.array(choice.getField("k")),
        lambda k: F.coalesce(*[F.when(k == j, outcome[name]) for j, name in enumerate(names)]),
    )[0]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number that ``key`` draws in ``tree``; a null key draws like any other value."""
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in tree:
        regions[shard.region][shard.rack].append(shard)
    region_weights, region_outcomes = {}, {}
    for region, racks in regions.items():
        outcomes, weights = {}, {}
        for rack, shards in racks.items():
            names = {f"{region}/{rack}/{s.number}": s for s in shards}
            outcomes[rack] = _draw(key, {n: s.weight for n, s in names.items()}, {n: F.lit(s.number) for n, s in names.items()})
            weights[rack] = sum(s.weight for s in shards)
        region_weights[region] = sum(weights.values())
        region_outcomes[region] = _draw(
            key, {f"{region}/{r}": w for r, w in weights.items()}, {f"{region}/{r}": o for r, o in outcomes.items()}
        )
    return _draw(key, region_weights, region_outcomes)


def assign_shards(documents: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """Shard, gapless slot in the shard, size and checksum of every document.

    Reads ``doc_id`` and ``text``.  The shard follows from doc_id alone, so
    repeated ids share a shard, each row with a slot of its own.  Null text has
    no bytes and checksum 0.  ``grown`` is a second tree, whose shard is given as
    grown_shard.  An empty table gives an empty result.
    """
    key = F.col("doc_id")
    slice_of = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLICES)).cast("int")
    placed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        shard_of(key, tree).cast("int").alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        slice_of.alias("slice"),
    )
    # Slots before each slice: one row per shard and slice, whatever the input.
    slices = (
        documents.select(shard_of(key, tree).cast("int").alias("shard"), slice_of.alias("slice"))
        .groupBy("shard", "slice")
        .count()
        .selectExpr(
            "shard",
            "slice",
            "coalesce(sum(count) over (partition by shard order by slice"
            " rows between unbounded preceding and 1 preceding), 0) as before",
        )
    )
    return (
        placed.selectExpr(
            "*", "row_number() over (partition by shard, slice order by doc_id, text_crc32, size) as place"
        )
        .join(F.broadcast(slices), ["shard", "slice"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("before") + F.col("place") - 1).cast("bigint").alias("slot"),
            "grown_shard",
        )
    )
