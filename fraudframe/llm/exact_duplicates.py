"""Exact duplicates by sorting whole texts.

Sampled splitters deal the texts to ranges, each range is sorted on disk, and
equal texts then stand next to each other, where neighbours are compared in
full. The order is that of a text's first characters, then of its digest and its
id: short keys, so that no splitter is a whole text, and a text that a third of
all rows share is still spread over many ranges. Such a run of equal texts is
put together again from the first and last run of each range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.llm.arrow import slices
from fraudframe.session import broadcast_if_small, materialize

HEAD_CHARS = 64
SMALL_ENDS = 1_000_000


def _copied(array: pa.Array) -> pa.Array:
    """The same values without the batch around them."""
    return array.take(pa.array(np.arange(len(array))))


def _marked(range_id: int, ids: pa.Array, starts: np.ndarray, digests: pa.Array, text: pa.Array, run: int, last: bool = False) -> pa.RecordBatch:
    """Rows of whole runs that begin at ``starts``; ``text`` is the first run's and ``run`` its number.

    A range's first and last run may go on in the next range: they are open, and
    their first row carries the text.
    """
    n, sizes = len(ids), np.diff(np.append(starts, len(ids)))
    at = np.repeat(np.arange(len(starts)), sizes)
    ahead = np.zeros(n, dtype=bool)
    ahead[starts] = True
    is_open = np.zeros(n, dtype=bool)
    if run == 0 or last:
        is_open[: sizes[0]] = True
        text = pa.concat_arrays([text, pa.nulls(n - 1, text.type)])
    else:
        text = pa.nulls(n, text.type)
    return pa.RecordBatch.from_arrays(
        [
            ids, ids.take(pa.array(starts[at])), pa.array(sizes[at]), digests.take(pa.array(at)), pa.array(ahead),
            pa.array(np.full(n, 2 * range_id + (run > 0)), mask=~is_open), text,
        ],
        names=["id", "keep_id", "group_size", "text_sha256", "ahead", "open", "text"],
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal texts in one sorted range; of the run at hand, only ids are held."""
    range_id, run = TaskContext.get().partitionId(), 0
    held: list[pa.Array] = []
    digest = text = None
    for batch in slices(batches):
        ids, texts, digests = (batch.column(c) for c in ("id", "text", "text_sha256"))
        if not len(ids):
            continue
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False).astype(bool)
        starts = np.flatnonzero(np.append(not held or not texts[:1].equals(text), differs))
        if not len(starts):
            held.append(_copied(ids))
            continue
        first, end = int(starts[0]), int(starts[-1])
        if held:
            yield _marked(range_id, pa.concat_arrays([*held, ids[:first]]), np.array([0]), digest, text, run)
            run += 1
        if end > first:
            yield _marked(range_id, ids[first:end], starts[:-1] - first, digests.take(pa.array(starts[:-1])), texts[first : first + 1], run)
            run += len(starts) - 1
        held, digest, text = [_copied(ids[end:])], _copied(digests[end : end + 1]), _copied(texts[end : end + 1])
    if held:
        yield _marked(range_id, pa.concat_arrays(held), np.array([0]), digest, text, run, last=True)


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", normalise: Callable[[Column], Column] | None = None, keep: str = "smallest"
) -> DataFrame:
    """The group of equal texts of every row of ``docs``, and the row that stays.

    ``docs`` has ``text`` and an id; other columns are not read. ``normalise``
    changes texts before they are compared; a null text counts as empty. Returns
    the id, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept`` and ``text_sha256``. Exactly one row of a group is kept: of rows that
    share its id, any one. A null id is kept only in a group without another.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest")
    text = F.coalesce(normalise(F.col("text")) if normalise else F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.sha2("text", 256).alias("text_sha256"), F.substring("text", 1, HEAD_CHARS).alias("head"))
    ids = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    order = ["head", "text_sha256", ids]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "text_sha256")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, keep_id {kind}, group_size bigint, text_sha256 string, ahead boolean, open bigint, text string"
    found = materialize(ranges.mapInArrow(_compare_neighbours, schema))

    same = Window.partitionBy("text")
    whole = found.filter("text is not null").select(
        "open", F.sum("group_size").over(same).alias("all"), F.min(F.struct("open", "keep_id")).over(same).alias("first")
    )
    joined = found.drop("text").join(broadcast_if_small(whole, SMALL_ENDS), "open", "left")
    closed = F.col("open").isNull()
    return joined.select(
        F.col("id").alias(id_column),
        F.when(closed, F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        F.when(closed, F.col("group_size")).otherwise(F.col("all")).alias("group_size"),
        (F.col("ahead") & (closed | F.col("open").eqNullSafe(F.col("first.open")))).alias("kept"),
        "text_sha256",
    )
