"""Exact top-k inner products over an impact-ordered index.

Candidates lie in blocks. A block's index is a list of postings: the places of all
values that are not zero, in segments by the size of the value, quantised to powers
of two. Queries add up the segment of the largest values first, then the next.
After each it is known how long the rest of every vector is; what is left can change
a score by no more than the product of the two lengths. A query stops once few
vectors can still reach its k-th best sure score, and only those are scored exactly.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.session import default_parallelism, materialize

AT_ONCE = 128  # queries scored together
GROUPS_PER_CORE = 4  # groups of blocks, each of which gets its own copy of the queries


class ImpactIndex:
    """Posting lists of a block of whole-number vectors, by descending size of their values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        by_component = np.ascontiguousarray(vectors.T)
        impact = np.frexp(np.abs(by_component).astype(float))[1].astype(np.int16)  # 0 only for zeros
        # A posting is its place among all components of all rows, component first.
        self.postings = np.argsort(-impact, axis=None, kind="stable")[: np.count_nonzero(impact)]
        self.values = by_component.ravel()[self.postings].astype(float)
        ends = [0, *(np.flatnonzero(np.diff(impact.ravel()[self.postings])) + 1), len(self.postings)]
        self.segments = []  # the postings of each size, and the length of what every vector has left after them
        left = np.zeros(len(ids))
        for start, stop in reversed(list(itertools.pairwise(ends))):
            self.segments.insert(0, (slice(start, stop), np.sqrt(left)))
            left = left + np.bincount(self.postings[start:stop] % len(ids), np.square(self.values[start:stop]), len(ids))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's ``k`` best vectors, without those that have its own id."""
        found: list[tuple[np.ndarray, np.ndarray]] = [None] * len(queries)
        spread = np.zeros(self.vectors.shape[::-1])  # one segment's values at their places, for all queries at once
        for start in range(0, len(queries), AT_ONCE):
            at = np.arange(start, min(start + AT_ONCE, len(queries)))
            scores = np.where(self.ids == own[at, None], -np.inf, 0.0)
            for segment, rest in self.segments:
                asked = queries[at].astype(float)
                spread.ravel()[self.postings[segment]] = self.values[segment]
                scores += asked @ spread
                spread.ravel()[self.postings[segment]] = 0.0
                margin = np.linalg.norm(asked, axis=1)[:, None] * rest * (1 + 1e-9)
                bar = np.partition(scores - margin, -min(k, len(rest)), axis=1)[:, -min(k, len(rest))]
                possible = (scores + margin >= bar[:, None]) & (scores > -np.inf)
                proven = (possible.sum(axis=1) <= 8 * k) | (not rest.any())
                for i in np.flatnonzero(proven):
                    found[at[i]] = self._exact(queries[at[i]], np.flatnonzero(possible[i]), k)
                at, scores = at[~proven], scores[~proven]
                if not len(at):
                    break
        return found

    def _exact(self, query: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[at] @ query
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at[best]], scores[best]


def _blocks(vectors: DataFrame, rows: int, total: int, name: str) -> DataFrame:
    """Vectors packed into rows of about ``rows`` vectors each."""
    block = F.pmod(F.xxhash64("id", "values"), F.lit(-(-total // rows) or 1))
    packed = vectors.groupBy("width", block.alias(name)).agg(F.collect_list(F.struct("id", "values")).alias("v"))
    return packed.select("width", name, F.col("v.id").alias(f"{name}_ids"), F.flatten("v.values").alias(f"{name}_values"))


def top_inner_products(
    vectors: DataFrame, is_query: F.Column, k: int, scale: int = 256, block_rows: int = 8192, query_rows: int = 1024
) -> DataFrame:
    """The ``k`` candidates of largest integer inner product for every query.

    ``vectors`` has id and embedding; each component x becomes floor(scale * x).
    Rows for which ``is_query`` holds are the queries, all rows with other ids
    their candidates. Ties go to the smaller id. Vectors that are null or empty, or
    hold a null or non-finite component, take no part, and vectors of different
    width never meet. Returns query_id, rank (from 1), id and score.

    Equal query rows are one query. Different vectors under one id are queries of
    their own, each with its ranks from 1. As candidates, all rows count.

    A block of candidates is shuffled and indexed once and meets one block of
    queries after the other, so a task searches one of either at a time, whatever the
    size of the table. Queries are copied once for each group of blocks, of which there
    are a few per core, and always shuffled: their copies may far outgrow a broadcast.
    """
    good = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = vectors.filter(good).filter("id is not null").select("id", whole.alias("values"), is_query.alias("asks"))
    rows = materialize(rows.withColumn("width", F.size("values")))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks")).first()
    index = _blocks(rows, block_rows, counts["all"], "block")
    asked = _blocks(rows.filter("asks").dropDuplicates(["id", "values"]), query_rows, counts["asks"], "asked")
    groups = min(-(-counts["all"] // block_rows) or 1, GROUPS_PER_CORE * default_parallelism(vectors.sparkSession))
    index = index.withColumn("group", F.pmod("block", F.lit(groups)).cast("bigint"))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
    pairs = index.join(asked.drop("asked").hint("merge"), ["width", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found = None, None  # the block indexed last; equal blocks follow each other
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, asks, queries = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("block_ids", "block_values", "asked_ids", "asked_values")
                )
                queries = queries.reshape(len(asks), -1)
                here = (batch.column("width")[i].as_py(), batch.column("block")[i].as_py())
                if here != at:
                    at, found = here, ImpactIndex(ids, values.reshape(len(ids), -1))
                best = found.search(queries, asks, k)
                sizes = [len(x) for x, _ in best]
                digests = np.array([hashlib.blake2b(q.tobytes(), digest_size=16).digest() for q in queries], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asks, sizes)), pa.array(np.repeat(digests, sizes), pa.binary()),
                        pa.array(np.concatenate([x for x, _ in best])), pa.array(np.concatenate([s for _, s in best])),
                    ],
                    names=["query_id", "vector", "id", "score"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    hits = pairs.mapInArrow(search, f"query_id {kind}, vector binary, id {kind}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
