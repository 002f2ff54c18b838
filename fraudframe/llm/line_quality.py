"""Document quality from line labels of a linear-chain conditional random field.

Every line is good or bad, judged by its own shape, by that of the lines next to
it, and by how labels follow each other. A document's score is the mean, weighted
by line length, of the forward-backward probabilities that its lines are good.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudframe.llm.arrow import lists, map_batches

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b"#*$%&|<>{}[]=_\\/~^"
_SHOUTS = b"!?"
_STOPS = b".,;:"
SHAPE = 11  # features of a line on its own
WIDTH = 3 * SHAPE
BLOCK_LINES = 4096


def _shape(line: bytes, seen: set[bytes]) -> tuple[float, ...]:
    size, words = len(line), line.split()
    if not words:
        return (1.0,) + (0.0,) * (SHAPE - 1)
    share = [1 - len(line.translate(None, kind)) / size for kind in (_UPPER, _DIGITS, _MARKS, _SHOUTS, _STOPS)]
    again = float(line in seen)
    seen.add(line)
    distinct = len(set(words)) / len(words)
    return (1.0, np.log1p(len(words)) / 5, size / len(words) / 10, distinct, *share, float(line.rstrip()[-1:] in b".!?"), again)


def _lines(text: str | None) -> Iterator[bytes]:
    """Lines one by one; null and empty texts are one empty line."""
    data = (text or "").encode("utf-8", "surrogatepass")
    for line in io.BytesIO(data):
        yield line.removesuffix(b"\n")
    if not data or data.endswith(b"\n"):
        yield b""


def line_shapes(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each line's own features and weight, in blocks of lines."""
    lines, seen = _lines(text), set()
    while block := list(islice(lines, BLOCK_LINES)):
        yield np.array([_shape(x, seen) for x in block]), np.array([len(x) + 1.0 for x in block])


def with_neighbours(own: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Features of lines and of those next to them, for texts of the given lengths one after another."""
    full = np.zeros((len(own), WIDTH))
    full[:, :SHAPE] = own
    full[1:, SHAPE : 2 * SHAPE] = own[:-1]
    full[:-1, 2 * SHAPE :] = own[1:]
    ends = np.cumsum(lengths)
    full[ends - lengths, SHAPE : 2 * SHAPE] = 0
    full[ends - 1, 2 * SHAPE :] = 0
    return full


def line_scores(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How good each line looks by its own and its neighbours' features, and the lines' weights.

    Only a few numbers per line are held, however long the text.
    """
    parts = [(own @ weights.reshape(3, SHAPE).T, sizes) for own, sizes in line_shapes(text)]
    said = np.concatenate([x for x, _ in parts])
    good = said[:, 0].copy()
    good[1:] += said[:-1, 1]
    good[:-1] += said[1:, 2]
    return good, np.concatenate([x for _, x in parts])


@dataclass
class LineModel:
    """Weights of a line being good, and scores of each label following each other one."""

    weights: np.ndarray
    moves: np.ndarray


def forward_backward(good: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and expected label pairs over all chains.

    ``good`` holds the line scores of chains of the given lengths, one after
    another. Chains advance together, line by line.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    local = np.stack([np.zeros_like(good), good], axis=1)
    ahead, back = local.copy(), np.zeros_like(local)
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        step = ahead[at - 1][:, :, None] + moves
        ahead[at] += np.logaddexp(step[:, 0], step[:, 1])
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        step = moves + (local[at] + back[at])[:, None, :]
        back[at - 1] = np.logaddexp(step[:, :, 0], step[:, :, 1])
    both = ahead + back
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), dtype=bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + moves + (local[at] + back[at])[:, None, :] - total[at][:, None, None]
    return np.exp(both[:, 1] - total), np.exp(pairs).sum(axis=0)


def fit_line_model(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 250) -> LineModel:
    """Maximum likelihood with every line labelled as its document, by gradient ascent (Adam)."""
    truth = np.repeat(labels, lengths).astype(float)
    stays = np.array([[((lengths - 1) * (labels == 0)).sum(), 0], [0, ((lengths - 1) * (labels == 1)).sum()]])
    theta = np.zeros(WIDTH + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        good, pairs = forward_backward(features @ theta[:WIDTH], lengths, theta[WIDTH:].reshape(2, 2))
        gradient = np.append(features.T @ (truth - good), (stays - pairs).ravel()) / len(truth) - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return LineModel(theta[:WIDTH], theta[WIDTH:].reshape(2, 2))


def train_line_model(
    docs: DataFrame, labels: DataFrame, sample: int = 6000, max_lines: int = 300
) -> LineModel:
    """Fit on a bounded sample of labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1;
    null is no label). At most ``sample`` labelled documents are used, picked by
    a hash of the id, and of those the ones of at most ``max_lines`` lines: eleven
    numbers a line, or 160 MB at most, are sent to the driver.
    Without any label, every score is one half.
    """
    picked = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        keep = [i for i, t in enumerate(texts) if (t or "").count("\n") < max_lines]
        found = {i: np.concatenate([own for own, _ in line_shapes(texts[i])]).ravel() for i in keep}
        return pa.RecordBatch.from_arrays(
            [batch.column("quality").take(pa.array(keep, pa.int64())), lists([found[i] for i in keep], pa.float64())],
            names=["quality", "features"],
        )

    table = map_batches(rows.withColumn("quality", F.col("quality").cast("int")), features, "quality int, features array<double>").toArrow()
    if not len(table):
        return LineModel(np.zeros(WIDTH), np.zeros((2, 2)))
    column = table.column("features").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy()) // SHAPE
    features = with_neighbours(column.flatten().to_numpy().reshape(-1, SHAPE), lengths)
    return fit_line_model(features, lengths, table.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """The other columns of ``docs`` and, in place of ``text``, its ``score`` from 0 to 1."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [line_scores(t, model.weights) for t in batch.column("text").to_pylist()]
        lengths = np.array([len(w) for _, w in found])
        good, _ = forward_backward(np.concatenate([g for g, _ in found]), lengths, model.moves)
        weights, starts = np.concatenate([w for _, w in found]), np.cumsum(lengths) - lengths
        scores = np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts)
        kept = [c for c in batch.schema.names if c != "text"]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(np.clip(scores, 0, 1))], names=[*kept, "score"]
        )

    return map_batches(docs, lambda batch: score(batch) if batch.num_rows else None, docs.drop("text").schema.add("score", "double"))
