"""Reproducible splits and folds.

Two kinds of assignment:

* **Keyed** splits compare each row's keyed uniform ``u(seed, key)`` with
  cumulative weights. They are a pure projection: no shuffle, no ordering,
  and the same on every partitioning.
* **Exact-size** splits order rows by ``(u(seed, key), key)`` and cut that
  order at given positions (exactly floor(0.7 n) training rows, five
  stratified folds, ...). A global ``row_number`` would pull every row into
  one task, so instead the 32-bit hash is bucketed by its top bits, bucket
  sizes are counted (a small aggregate), and only rows in the few buckets
  that contain a cut position are ranked exactly, by a window per bucket.
  Every other row learns its segment from its bucket number alone.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.functions.columns import keyed_hash, keyed_uniform

# Hash buckets used to locate cut positions; each bucket holds about n / 2^16
# rows, which bounds the rows ranked by any one window task.
DEFAULT_BUCKET_BITS = 16
# Upper bound on distinct groups (e.g. class values) for stratified cuts.
MAX_GROUPS = 10_000


def keyed_split(
    key: str, seed: int, bounds: Sequence[tuple[float, str]], otherwise: str
) -> Column:
    """Name of the first ``(bound, name)`` with ``u(seed, key) < bound``, else ``otherwise``."""
    u = keyed_uniform(seed, key)
    expr = None
    for bound, name in bounds:
        cond = u < F.lit(float(bound))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))


def train_test(key: str = "txn_id", seed: int = 1234, train_share: float = 0.7) -> Column:
    return keyed_split(key, seed, [(train_share, "train")], "test")


def train_validation_test(key: str = "txn_id", seed: int = 1234) -> Column:
    return keyed_split(key, seed, [(0.7, "train"), (0.85, "validation")], "test")


def rank_segments(
    df: DataFrame,
    key: str,
    seed: int,
    cuts: Callable[[int], Sequence[int]],
    group: str | None = None,
    out: str = "segment",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Adds ``out``: how many cut positions lie at or before the row's position.

    Rows are ordered by ``(keyed_hash(seed, key), key)`` within ``group`` (or
    globally); ``cuts(n)`` gives the 0-based cut positions for a group of n
    rows. ``df`` is scanned twice, so callers pass a materialized frame.
    """
    shift = 32 - bucket_bits
    d = df.withColumn("_h", keyed_hash(seed, key)).withColumn("_b", F.shiftright("_h", shift))
    gcols = [group] if group else []
    counts = d.groupBy(*gcols, "_b").agg(F.count(F.lit(1)).alias("_n")).collect()

    per_group: dict[object, list[tuple[int, int]]] = {}
    for row in counts:
        g = row[group] if group else None
        per_group.setdefault(g, []).append((row["_b"], row["_n"]))
    if len(per_group) > MAX_GROUPS:
        raise ValueError(f"too many groups for exact cuts: {len(per_group)}")

    plain_seg: Column | None = None  # segment for rows outside cut buckets
    exact_seg: Column | None = None  # segment for rows inside cut buckets
    in_cut: Column | None = None
    offset: Column | None = None
    for g, buckets in per_group.items():
        buckets.sort()
        starts, total = [], 0
        for _, n in buckets:
            starts.append(total)
            total += n
        ids = [b for b, _ in buckets]
        seg_plain = F.lit(0)
        seg_exact = F.lit(0)
        cut_buckets: dict[int, int] = {}
        for c in sorted(cuts(total)):
            if c >= total:
                continue
            if c <= 0:
                seg_plain = seg_plain + F.lit(1)
                seg_exact = seg_exact + F.lit(1)
                continue
            i = bisect.bisect_right(starts, c) - 1
            bc = ids[i]
            cut_buckets[bc] = starts[i]
            seg_plain = seg_plain + (F.col("_b") > bc).cast("int")
            seg_exact = seg_exact + ((F.col("_b") > bc) | ((F.col("_b") == bc) & (F.col("_pos") >= c))).cast("int")
        gmatch = F.lit(True) if group is None else F.col(group).eqNullSafe(F.lit(g))
        plain_seg = F.when(gmatch, seg_plain) if plain_seg is None else plain_seg.when(gmatch, seg_plain)
        exact_seg = F.when(gmatch, seg_exact) if exact_seg is None else exact_seg.when(gmatch, seg_exact)
        if cut_buckets:
            mine = gmatch & F.col("_b").isin(list(cut_buckets))
            in_cut = mine if in_cut is None else in_cut | mine
            for bc, start in cut_buckets.items():
                here = gmatch & (F.col("_b") == bc)
                offset = F.when(here, F.lit(start)) if offset is None else offset.when(here, F.lit(start))

    if plain_seg is None:  # empty input
        return d.withColumn(out, F.lit(0)).drop("_h", "_b")
    if in_cut is None:
        return d.withColumn(out, plain_seg).drop("_h", "_b")
    plain = d.where(~in_cut).withColumn(out, plain_seg)
    w = Window.partitionBy(*gcols, "_b").orderBy("_h", key)
    exact = (
        d.where(in_cut)
        .withColumn("_pos", offset + F.row_number().over(w) - F.lit(1))
        .withColumn(out, exact_seg)
        .drop("_pos")
    )
    return plain.unionByName(exact).drop("_h", "_b")


def labelled_segments(df: DataFrame, segment: str, names: Sequence[str], out: str = "split") -> DataFrame:
    """Replace a segment number by its name."""
    expr = F.element_at(F.array(*[F.lit(n) for n in names]), F.col(segment) + F.lit(1))
    return df.withColumn(out, expr).drop(segment)


def exact_train_test(df: DataFrame, key: str, seed: int, train_rows: Callable[[int], int]) -> DataFrame:
    """'train' for the first ``train_rows(n)`` rows in keyed order, 'test' after."""
    seg = rank_segments(df, key, seed, lambda n: [train_rows(n)], out="_seg")
    return labelled_segments(seg, "_seg", ["train", "test"])


def floor_share(share_num: int, share_den: int) -> Callable[[int], int]:
    """floor(n * num / den) with integer arithmetic."""
    return lambda n: (n * share_num) // share_den


def ceil_share(share_num: int, share_den: int) -> Callable[[int], int]:
    """ceil(n * num / den) with integer arithmetic."""
    return lambda n: -((-n * share_num) // share_den)


def round_half_even_share(share_num: int, share_den: int) -> Callable[[int], int]:
    """round(n * num / den), halves to even, with integer arithmetic."""

    def f(n: int) -> int:
        q, r = divmod(n * share_num, share_den)
        twice = 2 * r
        if twice > share_den or (twice == share_den and q % 2 == 1):
            return q + 1
        return q

    return f


def nested_holdout(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Test = first ceil(0.1 h) rows, validation = next up to h = ceil(0.3 n), then train."""

    def cuts(n: int) -> list[int]:
        h = ceil_share(3, 10)(n)
        s = ceil_share(1, 10)(h)
        return [s, h]

    seg = rank_segments(df, key, seed, cuts, out="_seg")
    return labelled_segments(seg, "_seg", ["test", "validation", "train"])


def stratified_folds(df: DataFrame, key: str, label: str, seed: int = 5, k: int = 5) -> DataFrame:
    """Adds ``fold``: floor(k p / n_c) for the row's position p within its class."""
    return rank_segments(
        df, key, seed, lambda n: [-((-f * n) // k) for f in range(1, k)], group=label, out="fold"
    )
