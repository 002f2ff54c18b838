"""Quality rules on text statistics, with robust multivariate outlier rejection.

Every document gets a vector of transformed statistics. For each language and
source, a minimum-covariance-determinant estimate describes the bulk of the
documents. Several starts each take concentration steps, which re-estimate mean
and covariance from the closest three quarters; the start whose covariance has
the smallest determinant goes on. Documents far from it by Mahalanobis distance
are rejected, as are those that fail the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudframe.llm.arrow import map_batches
from fraudframe.llm.shingles import word_hashes
from fraudframe.session import broadcast_if_small, materialize

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Transformed statistics, and the spread that each one is granted at least. A
# narrower one is widened to it, or a rule that nearly all documents satisfy
# exactly would make every small departure an outlier.
FEATURES = {
    "ln(1 + n_words)": 0.5,
    "word_chars / greatest(n_words, 1)": 0.5,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.05,
    "sqrt(n_dup_lines / greatest(n_words, 1))": 0.05,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.12,
}
CORE_SHARE = 0.75
STARTS = 4  # medians, all rows, and two random eighths of the rows
FIRST_STEPS, LAST_STEPS = 2, 2  # for every start, then for the best one
SMALL_GROUPS = 10_000


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h, windows = word_hashes(words), np.zeros(n, dtype=np.uint64)
    for j in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (h[j : j + n] ^ np.uint64(j))
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    twice = order[np.append(same, False) | np.insert(same, 0, False)]
    edges[twice] += 1
    edges[twice + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words)


def text_statistics(docs: DataFrame) -> DataFrame:
    """The other columns of ``docs`` and, in place of ``text``, the counts named in COUNTS."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([_statistics(t) for t in batch.column("text").to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
        kept = [c for c in batch.schema.names if c != "text"]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *(pa.array(x) for x in rows.T)], names=[*kept, *COUNTS]
        )

    schema = docs.drop("text").schema
    for c in COUNTS:
        schema = schema.add(c, "long")
    return map_batches(docs, count, schema)


def chi_square_quantile(share: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(share) * a**0.5) ** 3


def _distance(center: str, inverse: str) -> F.Column:
    """Squared Mahalanobis distance of the array column x."""
    d = len(FEATURES)
    gaps = [F.col("x")[i] - F.col(center)[i] for i in range(d)]
    terms = [gaps[i] * gaps[j] * F.col(inverse)[i * d + j] for i in range(d) for j in range(d)]
    return sum(terms[1:], terms[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Center, inverse covariance and log determinant of the ``x`` of each group and start."""
    d, floors = len(FEATURES), np.square(list(FEATURES.values()))
    sums = F.array(*(F.sum(F.col("x")[i]) for i in range(d)))
    squares = F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(d)))
    moments = rows.groupBy("g", "start").agg(F.count("*").alias("n"), sums.alias("sums"), squares.alias("squares"))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            centers, inverses, sizes = [], [], []
            for n, sums, squares in zip(f["n"], f["sums"], f["squares"]):
                mean = np.asarray(sums, dtype=float) / n
                cov = np.asarray(squares, dtype=float).reshape(d, d) / n - np.outer(mean, mean)
                cov += np.diag(np.maximum(floors - np.diag(cov), 1e-6 * floors))
                centers.append(mean)
                inverses.append(np.linalg.inv(cov).ravel())
                sizes.append(np.linalg.slogdet(cov)[1])
            yield pd.DataFrame({"g": f["g"], "start": f["start"], "center": centers, "inverse": inverses, "size": sizes})

    return materialize(moments.mapInPandas(invert, "g bigint, start int, center array<double>, inverse array<double>, size double"))


def _first_estimates(rows: DataFrame) -> DataFrame:
    """One estimate for each group and start, from ``rows`` (g, x)."""
    d = len(FEATURES)
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(d)))
    eye = F.array(*(F.lit(1.0 / f**2 if i == j else 0.0) for i, f in enumerate(FEATURES.values()) for j in range(d)))
    middle = rows.groupBy("g").agg(medians.alias("center"))
    middle = middle.select("g", F.lit(0).alias("start"), "center", eye.alias("inverse"), F.lit(0.0).alias("size"))
    eighth = F.pmod(F.xxhash64("x"), F.lit(8)).cast("int")
    members = F.filter(F.sequence(F.lit(1), F.lit(STARTS - 1)), lambda s: (s == 1) | (eighth == s))
    return materialize(middle).unionByName(_estimates(rows.select("g", "x", F.explode(members).alias("start"))))


def _distances(rows: DataFrame, model: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Distance of every row from each of its group's estimates, and the ``cut`` below which ``share`` of them lie."""
    near = rows.join(broadcast_if_small(model, STARTS * SMALL_GROUPS), "g").select("g", "start", "x", _distance("center", "inverse").alias("distance"))
    return near, materialize(near.groupBy("g", "start").agg(F.percentile_approx("distance", share).alias("cut")))


def bulk_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant of each group of ``rows`` (g, x): g, center, inverse and size."""

    def concentrate(model: DataFrame, steps: int) -> DataFrame:
        for _ in range(steps):
            near, cut = _distances(rows, model, CORE_SHARE)
            model = _estimates(near.join(broadcast_if_small(cut, STARTS * SMALL_GROUPS), ["g", "start"]).filter("distance <= cut"))
        return model

    tried = concentrate(_first_estimates(rows), FIRST_STEPS)
    best = tried.groupBy("g").agg(F.min(F.struct("size", "start", "center", "inverse")).alias("best"))
    return concentrate(materialize(best.select("g", "best.*")), LAST_STEPS)


def mahalanobis(stats: DataFrame, groups: list[str]) -> DataFrame:
    """``stats`` with ``distance``, squared and scaled so that a normal bulk follows chi-square.

    Rows whose group columns are null form groups of their own. The estimate
    uses every row; only a few rows per group are ever broadcast, and only if
    there are few groups.
    """
    d = len(FEATURES)
    x = F.array(*(F.expr(e).cast("double") for e in FEATURES))
    group = F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in groups))
    # The caller's columns travel in one struct, so that none can clash with those below.
    rows = materialize(stats.select(F.struct(*stats.columns).alias("row"), group.alias("g"), x.alias("x")))
    model = bulk_estimates(rows.select("g", "x"))
    _, cut = _distances(rows.select("g", "x"), model, 0.5)
    # A core narrower than a normal bulk is widened to it, never the other way.
    scaled = model.join(cut, ["g", "start"]).withColumn("scale", F.greatest(F.lit(1.0), F.col("cut") / chi_square_quantile(0.5, d)))
    found = rows.join(broadcast_if_small(scaled, SMALL_GROUPS), "g")
    return found.select("row.*", (_distance("center", "inverse") / F.col("scale")).alias("distance"))


def quality_rules(docs: DataFrame, groups: list[str], share: float = 1 - 1e-5) -> DataFrame:
    """The base counts, ``base_failed``, ``distance`` and ``kept`` of every row.

    ``docs`` has ``text``, the ``groups`` columns and any others, which pass
    through. A text fails the base rules with fewer than 20 words, or with more
    than 30 in 100 words inside repeated eight-word windows; a null text counts
    as empty. Of the rest, ``kept`` ones lie within the ``share`` quantile of
    their group's distances. Documents that fail the base rules take no part in
    the estimates and have no distance.
    """
    stats = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    stats = materialize(stats)
    judged = mahalanobis(stats.filter("not base_failed"), groups)
    judged = judged.withColumn("kept", F.col("distance") <= chi_square_quantile(share, len(FEATURES)))
    failed = stats.filter("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed)
