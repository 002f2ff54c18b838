"""Stable shards by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard (a position in ``weights``) that wins the key's draw.

    Every shard draws -ln(u)/weight from a hash of the key and its own number;
    the smallest draw wins. A shard therefore gets keys in proportion to its
    weight, and adding, removing or reweighting one shard only moves keys into
    or out of that shard. Null is a key like any other; shards of weight zero
    get nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            top = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard), F.lit(seed)), 11)
            uniform = (top.cast("double") + 0.5) / float(2**53)
            draws.append(F.struct((-F.ln(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], name: str = "shard", seed: int = 0
) -> DataFrame:
    """``df`` with its shard in column ``name``; rows with equal keys stay together."""
    return df.withColumn(name, rendezvous_shard(F.col(key), weights, seed))
