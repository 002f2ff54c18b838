"""Exact k-nearest-neighbour search around pivots, and votes of the neighbours.

Up to ``MAX_PIVOTS`` training rows serve as pivots. Every row belongs to the cell
of its nearest pivot and is ordered there by its distance to it, its radius. The
triangle inequality then tells where neighbours can be:

1. Training rows and queries are sorted together by cell and radius. The training
   rows next to a query in that order bound the distance of its k-th neighbour.
2. A query visits only the cells that can hold a row within its bound, and of each
   only the rows whose radius differs from its own by no more than the bound.

Matrix products tell, within their rounding, which rows can be near; only for those
are distances added up feature by feature. Cells travel as blocks of at most
``BLOCK_ROWS`` rows, so a task holds two blocks at a time. Pivots are drawn from the
rows themselves, so dense regions get more cells.

Ties: equal distances are ordered by the lower training key.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.session import materialize

MAX_PIVOTS = 4096
BLOCK_ROWS = 1024
# Training rows on either side of a query that it meets first, for a bound on its k-th distance.
FIRST_LOOK = 512
# Queries that meet one stretch of training rows together.
ASK_ROWS = 128
# Room for rounding where distances to a pivot are compared.
SLACK = 1e-9

ROW = "id bigint, label double, fold bigint, asks boolean, vector array<double>"
BLOCK = (
    "asks boolean, cell int, low double, high double, ids binary, labels binary, "
    "folds binary, radii binary, bounds binary, vectors binary"
)
PACKED = {"ids": np.int64, "labels": np.float64, "folds": np.int64, "radii": np.float64, "bounds": np.float64, "vectors": np.float64}


def _distance(a: Iterable[np.ndarray], b: Iterable[np.ndarray]) -> np.ndarray:
    """Euclidean distance of points given feature by feature; arrays broadcast."""
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total = total + np.square(x - y)
    return np.sqrt(total)


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return _distance((x[:, None] for x in vectors.T), pivots.T)


def _squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all rows of ``a`` to all of ``b`` by one matrix product, and how far rounding may put each row's off.

    Not a number where squares overflow.
    """
    middle = b.mean(axis=0)
    a, b = a - middle, b - middle
    own, other = np.square(a).sum(axis=1), np.square(b).sum(axis=1)
    # The squares take part as two more features: adding them afterwards takes longer than the product.
    found = np.column_stack([a, own, np.ones(len(a))]) @ np.column_stack([-2.0 * b, np.ones(len(b)), other]).T
    return found, 4 * (a.shape[1] + 8) * np.finfo(float).eps * (own + other.max())


def _within(squares: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all squares that do not exceed their row's limit, those that are not a number included."""
    return np.divmod(np.flatnonzero(~(squares > limit[:, None])), squares.shape[1])


def _nearest(vectors: np.ndarray, pivots: np.ndarray, squares: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row and the distance to it; of equally near ones the first."""
    row, pivot = _within(squares, np.fmin.reduce(squares, axis=1) + 2 * off)
    far = _distance(vectors[row].T, pivots[pivot].T)
    order = np.lexsort((pivot, far, row))
    first = order[np.searchsorted(row, np.arange(len(vectors)))]
    return pivot[first], far[first]


def _bound(
    vectors: np.ndarray, folds: np.ndarray, known: np.ndarray, known_folds: np.ndarray, k: int, squares: np.ndarray, off: np.ndarray
) -> np.ndarray:
    """A bound on each row's k-th distance: the k-th smallest one to ``known`` rows of other folds."""
    if len(known) < k:
        return np.full(len(vectors), np.inf)
    if np.isin(folds, known_folds).any():
        squares = np.where(folds[:, None] == known_folds, np.inf, squares)
    row, at = _within(squares, _kth(squares, k) + 2 * off)
    far = np.where(folds[row] == known_folds[at], np.inf, _distance(vectors[row].T, known[at].T))
    return far[np.lexsort((far, row))][np.searchsorted(row, np.arange(len(vectors))) + k - 1]


def _kth(distances: np.ndarray, k: int) -> np.ndarray:
    """The k-th smallest distance of each row; infinite where there are fewer."""
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class _Cells:
    """Pivots with the fold and the reach of their cells: bounded tables that travel with the tasks."""

    def __init__(self, pivots: np.ndarray, folds: np.ndarray, k: int):
        self.pivots, self.folds, self.k = pivots, folds, k
        self.low = np.full(len(pivots), np.inf)
        self.high = np.full(len(pivots), -np.inf)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds each row's cell, its radius and, as pivots are training rows, a first bound.

        Rows whose ``asks`` is false need no bound and have an infinite one.
        """
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                vectors, (folds,) = _vectors(batch, self.pivots.shape[1]), _columns(batch, "fold")
                asks = _columns(batch, "asks")[0].astype(bool) if "asks" in batch.schema.names else np.ones(len(folds), bool)
                bound = np.full(len(folds), np.inf)
                with np.errstate(all="ignore"):
                    squares, off = _squares(vectors, self.pivots)
                    cell, radius = _nearest(vectors, self.pivots, squares, off)
                    if asks.any():
                        bound[asks] = _bound(vectors[asks], folds[asks], self.pivots, self.folds, self.k, squares[asks], off[asks])
                added = [pa.array(cell.astype(np.int32)), pa.array(radius), pa.array(bound)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cell", "radius", "bound"])

    def visits(self, own: int, queries: dict[str, np.ndarray], probes: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cells that queries of one cell may visit, the distances to their pivots, and who visits which."""
        around = _to_pivots(self.pivots[own : own + 1], self.pivots)[0]
        room = queries["bound"] + SLACK * (1 + queries["radius"])
        # By the triangle inequality, cells of pivots farther off hold no row within the bounds.
        near = np.flatnonzero(around <= 2 * (queries["radius"] + room).max() + SLACK * around)
        far = _to_pivots(queries["vector"], self.pivots[near])
        room = (room + SLACK * far.max(axis=1))[:, None]
        reach = (far - room <= self.high[near]) & (far + room >= self.low[near]) & (far - queries["radius"][:, None] <= 2 * room)
        if probes is not None and probes < len(near):
            reach &= far <= _kth(far, probes)[:, None]
        return near, far, reach


def _block(asks: bool, cell: int, at: np.ndarray, radii: np.ndarray, rows: dict[str, np.ndarray]) -> dict:
    names = {"ids": "id", "labels": "label", "folds": "fold", "bounds": "bound"}
    packed = {name: rows[column][at] for name, column in names.items()} | {"radii": radii, "vectors": rows["vector"][at]}
    return {"asks": asks, "cell": cell, "low": radii.min(), "high": radii.max(), **{n: c.astype(PACKED[n]).tobytes() for n, c in packed.items()}}


def _cuts(cell: np.ndarray) -> Iterator[slice]:
    """Stretches of at most ``BLOCK_ROWS`` rows of one cell, in rows sorted by cell."""
    edges = [*np.flatnonzero(np.diff(cell, prepend=-1)), len(cell)]
    for start, stop in itertools.pairwise(edges):
        for first in range(start, stop, BLOCK_ROWS):
            yield slice(first, min(first + BLOCK_ROWS, stop))


def _query_blocks(cells: _Cells, rows: dict[str, np.ndarray], probes: int | None) -> Iterator[dict]:
    """Queries of one cell once for every cell they must visit, ordered by distance to its pivot."""
    near, distances, reach = cells.visits(rows["cell"][0], rows, probes)
    for i in np.flatnonzero(reach.any(axis=0)):
        at = np.flatnonzero(reach[:, i])
        at = at[np.argsort(distances[at, i], kind="stable")]
        far = distances[at, i]
        room = rows["bound"][at] + SLACK * (1 + far)
        yield _block(True, near[i], at, far, rows) | {"low": (far - room).min(), "high": (far + room).max()}


def _blocks(cells: _Cells, probes: int | None):
    """Cuts rows sorted by cell and radius into blocks, after tightening each query's bound."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        last = None  # the training rows just before this batch
        for batch in batches:
            names = ["id", "label", "fold", "asks", "cell", "radius", "bound"]
            rows = dict(zip(names, _columns(batch, *names), strict=True)) | {"vector": _vectors(batch, cells.pivots.shape[1])}
            asks = rows.pop("asks").astype(bool)
            train, queries = ({n: c[which] for n, c in rows.items()} for which in (~asks, asks))
            out = []
            for cut in _cuts(train["cell"]):
                at = np.arange(cut.start, cut.stop)
                out.append(_block(False, train["cell"][cut.start], at, train["radius"][at], train))

            seen = [np.concatenate([last[i], train[n]]) if last else train[n] for i, n in enumerate(("vector", "fold"))]
            place = np.cumsum(~asks)[asks] + len(seen[1]) - len(train["fold"])
            last = [c[-FIRST_LOOK:] for c in seen]
            for start in range(0, len(place), ASK_ROWS):
                some = slice(start, start + ASK_ROWS)
                around = slice(max(0, place[some][0] - FIRST_LOOK), place[some][-1] + FIRST_LOOK)
                known, folds = (c[around] for c in seen)
                if len(known):
                    with np.errstate(all="ignore"):
                        near = _squares(queries["vector"][some], known)
                        found = _bound(queries["vector"][some], queries["fold"][some], known, folds, cells.k, *near)
                    queries["bound"][some] = np.minimum(queries["bound"][some], found)
            for cut in _cuts(queries["cell"]):
                out.extend(_query_blocks(cells, {n: c[cut] for n, c in queries.items()}, probes))
            schema = schema or pa.schema(
                [("asks", pa.bool_()), ("cell", pa.int32()), ("low", pa.float64()), ("high", pa.float64())]
                + [(n, pa.binary()) for n in PACKED]
            )
            for start in range(0, len(out), 64):
                yield pa.RecordBatch.from_pylist(out[start : start + 64], schema=schema)

    return run


def _search(k: int):
    """The k nearest rows of a training block for every query of a query block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q, t = ({n: np.frombuffer(batch.column(f"{side}_{n}")[i].as_buffer(), kind) for n, kind in PACKED.items()} for side in "qt")
                here, there = (x["vectors"].reshape(len(x["ids"]), -1) for x in (q, t))
                room = q["bounds"] + SLACK * (1 + q["radii"])
                start = np.searchsorted(t["radii"], q["radii"] - room)
                stop = np.searchsorted(t["radii"], q["radii"] + room, side="right")
                met = []
                for first in range(0, len(room), ASK_ROWS):
                    some = slice(first, first + ASK_ROWS)
                    low, high = start[some].min(), stop[some].max()
                    if low < high:
                        with np.errstate(all="ignore"):
                            squares, off = _squares(here[some], there[low:high])
                            met.append(np.add(_within(squares, np.square(room[some]) + off), [[first], [low]]))
                asked, met = np.hstack(met) if met else np.empty((2, 0), int)
                apart = q["folds"][asked] != t["folds"][met]
                asked, met = asked[apart], met[apart]
                far = _distance(here[asked].T, there[met].T)
                good = np.flatnonzero(far <= q["bounds"][asked])
                good = good[np.lexsort((t["ids"][met[good]], far[good], asked[good]))]
                rank = np.arange(len(good)) - np.searchsorted(asked[good], asked[good])
                good = good[rank < k]
                found = [q["ids"][asked[good]], t["ids"][met[good]], far[good], t["labels"][met[good]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["qid", "tid", "distance", "tlabel"])

    return run


def _rows(df: DataFrame, features: Sequence[str], key: str, label: str | None, fold: F.Column) -> DataFrame:
    vector = F.array(*[F.col(f).cast("double") for f in features])
    label_column = F.col(label) if label else F.lit(None)
    rows = df.select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(label_column.cast("double"), F.lit(math.nan)).alias("label"),
        fold.alias("fold"), F.lit(label is None).alias("asks"), vector.alias("vector"),
    )
    return rows.where("id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def candidate_blocks(train: DataFrame, queries: DataFrame, k: int, probes: int | None = None) -> DataFrame | None:
    """Pairs of a query block (``q_`` columns) and a training block (``t_``) that can hold neighbours.

    Both frames have the columns of ``ROW``. None if there are no training rows.
    """
    # Of equal vectors, only the k lowest keys can be neighbours.
    same = Window.partitionBy(F.xxhash64("vector"), "fold", "vector").orderBy("id")
    train = materialize(train.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k).drop("copy"))
    wanted = min(MAX_PIVOTS, max(8 * k, math.isqrt(train.count()) // 2))
    chosen = train.select("vector", "fold").orderBy(F.xxhash64("vector"), "fold", "id").limit(wanted).collect()
    if not chosen:
        return None
    _, first = np.unique([r["vector"] for r in chosen], axis=0, return_index=True)
    cells = _Cells(np.array([chosen[i]["vector"] for i in first]), np.array([chosen[i]["fold"] for i in first]), k)

    placed = materialize(train.unionByName(queries).mapInArrow(cells.place, f"{ROW}, cell int, radius double, bound double"))
    for r in placed.where("not asks").groupBy("cell").agg(F.min("radius").alias("low"), F.max("radius").alias("high")).collect():
        cells.low[r["cell"]], cells.high[r["cell"]] = r["low"], r["high"]
    order = ["cell", "radius", "id"]
    blocks = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(cells, probes), BLOCK))
    q, t = (blocks.where(F.col("asks") == asks).select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side, asks in (("q", True), ("t", False)))
    return q.join(t, F.expr("q_cell = t_cell and q_low <= t_high and q_high >= t_low"))


def exact_knn(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    k: int,
    train_key: str = "txn_id",
    query_key: str = "txn_id",
    train_label: str = "class",
    exclude: str | None = None,
    probes: int | None = None,
) -> DataFrame:
    """(qid, rank, tid, distance, tlabel) for the k nearest training rows of each query.

    Keys are whole numbers. Rows without a key or with a missing or non-finite
    feature take no part; a query gets fewer than k rows only if there are fewer.
    ``exclude`` names a whole-number column in both frames; training rows sharing
    the query's value are skipped (cross-validation folds). With ``probes`` a
    query visits only the cells of that many nearest pivots, which bounds its
    work and makes the neighbours approximate.
    """
    fold = F.coalesce(F.col(exclude).cast("bigint"), F.lit(-(2**63))) if exclude else None
    known = _rows(train, features, train_key, train_label, F.lit(1).cast("bigint") if fold is None else fold)
    asked = _rows(queries, features, query_key, None, F.lit(0).cast("bigint") if fold is None else fold)
    pairs = candidate_blocks(known, asked, k, probes)
    if pairs is None:
        return train.sparkSession.createDataFrame([], "qid bigint, rank int, tid bigint, distance double, tlabel double")
    found = pairs.select(*[f"{side}_{c}" for side in "qt" for c in PACKED]).mapInArrow(_search(k), "qid bigint, tid bigint, distance double, tlabel double")
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("distance", "tid"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("qid", "rank", "tid", "distance", F.nullif("tlabel", F.lit(math.nan)).alias("tlabel"))


def majority_vote(neighbors: DataFrame, k: int | None = None) -> DataFrame:
    """(qid, prediction): most frequent label; ties to the label met first in rank order."""
    nb = neighbors if k is None else neighbors.where(F.col("rank") <= k)
    votes = nb.groupBy("qid", "tlabel").agg(F.count(F.lit(1)).alias("_v"), F.min("rank").alias("_first"))
    return votes.groupBy("qid").agg(
        F.max_by("tlabel", F.struct(F.col("_v"), -F.col("_first"))).alias("prediction")
    )


def weighted_vote(neighbors: DataFrame, k: int | None = None) -> DataFrame:
    """(qid, prediction): labels weighted by 1/distance; if any neighbour is at
    distance 0 only those vote, equally. Weight ties go to the lower label."""
    nb = neighbors if k is None else neighbors.where(F.col("rank") <= k)
    per = nb.groupBy("qid", "tlabel").agg(
        F.sum(F.when(F.col("distance") > 0, F.lit(1.0) / F.col("distance")).otherwise(F.lit(0.0))).alias("_inv"),
        F.count_if(F.col("distance") == 0).alias("_zeros"),
    )
    any_zero = F.max("_zeros").over(Window.partitionBy("qid")) > 0
    scored = per.withColumn("_score", F.when(any_zero, F.col("_zeros").cast("double")).otherwise(F.col("_inv")))
    return scored.groupBy("qid").agg(
        F.max_by("tlabel", F.struct(F.col("_score"), -F.col("tlabel"))).alias("prediction")
    )
