"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Signatures hold 128 minima in 32 bands. Documents that agree in a band are
candidates; two low bits of every minimum, packed into 32 bytes, then give a
similarity estimate corrected for chance agreement, and only pairs that may
reach the threshold are compared on their full sets.

Large groups of copies never become all pairs. Equal sets collapse into one
node first. Within a band bucket, documents are first compared with one
central member; afterwards only documents still in different components are
compared, and of those only pairs that the number of private shingles (found in
no other candidate) leaves a chance. Both bounds are exact, so no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudframe.llm.arrow import lists, map_batches
from fraudframe.llm.components import connected_components
from fraudframe.llm.shingles import MinHasher, shingle_set
from fraudframe.session import materialize

BANDS, ROWS, BITS = 32, 4, 2
SYMBOLS = BANDS * ROWS
WORDS = SYMBOLS * BITS // 64
# Standard deviations of the estimate by which a pair may fall short and still
# be compared exactly; at five, one true link in millions is left out.
SLACK = 5
SKETCH_WORDS = 16  # 64-bit words of an odd sketch, enough for texts of some thousand words
_SKETCH_COLUMNS = [f"odd{i}" for i in range(SKETCH_WORDS)]
_BIT_COLUMNS = [f"bits{i}" for i in range(WORDS)]
_NODE = ["node", "size", *_BIT_COLUMNS]


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for column in minima.reshape(BANDS, ROWS).astype(np.uint64).T:
        keys = (keys ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _packed_bits(minima: np.ndarray) -> np.ndarray:
    symbols = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(WORDS, -1)
    return np.bitwise_or.reduce(symbols << np.arange(0, 64, BITS, dtype=np.uint64), axis=1).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (id, text): id, size, set_key, band keys and packed bits.

    Null and wordless texts have size 0, a null set_key and no bands.
    """
    hasher = MinHasher(SYMBOLS)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, bands, bits = [], [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            if len(shingles):
                minima = hasher.minima(shingles)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(_band_keys(minima))
                bits.append(_packed_bits(minima))
            else:
                keys.append(None)
                bands.append(np.empty(0, dtype=np.int64))
                bits.append(np.zeros(WORDS, dtype=np.int64))
        packed = np.array(bits, dtype=np.int64).reshape(-1, WORDS)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists(bands, pa.int64())]
            + [pa.array(packed[:, i]) for i in range(WORDS)],
            names=["id", "size", "set_key", "bands", *_BIT_COLUMNS],
        )

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, size bigint, set_key binary, bands array<bigint>, "
    return map_batches(docs, sign, schema + ", ".join(f"{c} bigint" for c in _BIT_COLUMNS))


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity from packed bits, corrected for symbols equal by chance."""
    different = F.lit(0)
    for c in _BIT_COLUMNS:
        x = F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        different = different + F.bit_count(either)
    chance = 2.0**-BITS
    return (1 - different / SYMBOLS - chance) / (1 - chance)


def _may_link(percent: int) -> Column:
    """Whether rows ``l`` and ``r`` can reach the threshold, by estimate and by bound."""
    t = percent / 100
    agree = t + (1 - t) * 2.0**-BITS
    spread = (agree * (1 - agree) / SYMBOLS) ** 0.5 / (1 - 2.0**-BITS)
    common = F.least(F.expr("l.size - l.private"), F.expr("r.size - r.private"))
    union = F.greatest(F.expr("l.private + r.size"), F.expr("r.private + l.size"))
    return (100 * common >= percent * union) & (estimated_similarity("l", "r") >= t - SLACK * spread)


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that an odd number of shingles hash to."""
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view("<i8")


def _close_sketches(percent: int) -> Column:
    """Whether rows ``l`` and ``r`` differ in few enough bits: each shingle that only one of them has flips one."""
    differing = sum((F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}"))) for c in _SKETCH_COLUMNS), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * F.expr("l.size + r.size")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.filter(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingle_set(t) for t in batch.column("text").to_pylist()]
        sketches = np.array([_odd_sketch(x) for x in found], dtype=np.int64).reshape(-1, SKETCH_WORDS)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), lists([x.view(np.int64) for x in found], pa.int64()), *(pa.array(x) for x in sketches.T)],
            names=["node", "shingles", *_SKETCH_COLUMNS],
        )

    schema = f"node {docs.schema['id'].dataType.simpleString()}, shingles array<bigint>, "
    return map_batches(docs, sets, schema + ", ".join(f"{c} bigint" for c in _SKETCH_COLUMNS))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether the row has that id). Texts that are null or without
    words link with nothing. Rows that share an id are one document with
    several texts. Rows whose id is null are kept, without a component.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = materialize(signatures(docs))
    first = F.min(F.struct(F.col("id").alias("node"), "size", *_BIT_COLUMNS, "bands")).alias("first")
    nodes = signed.filter("size > 0 and id is not null").groupBy("set_key").agg(first).select("set_key", "first.*")
    nodes = materialize(nodes)

    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    entries = materialize(entries.join(crowded, "bucket"))
    candidates = entries.select(F.col("node").alias("id")).distinct()
    sets = materialize(_shingle_sets(docs.join(candidates, "id", "left_semi")))

    lone = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    lone = lone.agg(F.count("*").alias("n"), F.min("node").alias("node")).filter("n = 1")
    lone = lone.groupBy("node").agg(F.count("*").alias("private"))
    members = nodes.select(*_NODE).join(lone, "node", "left").fillna(0, ["private"])
    members = members.filter(100 * (F.col("size") - F.col("private")) >= percent * F.col("size"))
    members = materialize(entries.join(members, "node"))

    center = F.min(F.struct("private", "node", "size", *_BIT_COLUMNS))
    centers = members.groupBy("bucket").agg(center.alias("c"), F.count("*").alias("n")).filter("n > 1")
    centers = centers.select("bucket", "c.*")
    star = members.alias("l").join(centers.alias("r"), F.expr("l.bucket = r.bucket and l.node <> r.node") & _may_link(percent))
    links = materialize(_confirmed(star.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), sets, percent))

    groups = connected_components(links)
    labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(
        F.min(F.struct("private", "node", "component")).alias("c"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    mixed = mixed.filter("lo <> hi").select("bucket", F.col("c.component").alias("main"))
    labelled = labelled.join(mixed, "bucket").join(nodes.select("node", "bands"), "node")
    labelled = materialize(labelled.join(sets.select("node", *_SKETCH_COLUMNS).distinct(), "node"))
    apart = F.expr("l.bucket = r.bucket and l.component <> r.component and (r.component = r.main or l.node < r.node)")
    # A pair counts only in the first band that both share.
    once = F.expr("array_intersect(l.bands, r.bands)[0] = l.bucket")
    rest = labelled.filter("component <> main").alias("l").join(labelled.alias("r"), apart & _may_link(percent) & _close_sketches(percent) & once)
    more = _confirmed(rest.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), sets, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = nodes.select("set_key", "node").join(groups, "node", "left")
    named = named.select("set_key", F.coalesce("component", "node").alias("component"))
    found = signed.select("id", "size", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
