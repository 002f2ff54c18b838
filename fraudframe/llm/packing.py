"""Packing pieces of text into as few fixed-size sequences as possible.

A piece's length is all that matters, and there are only ``capacity`` lengths.
So Spark counts the lengths, the search runs on that bounded histogram, and its
result, a short list of sequence patterns with repeat counts, is dealt out to
the pieces by their number within their length.

The search is bin completion: a best-fit packing is the first incumbent. While
it uses more sequences than the total length needs, branch and bound opens a
sequence around the longest piece left, tries its undominated fillings, least
waste first, and gives up a branch once the waste rules out an improvement.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudframe.llm.numbering import numbered

Pattern = tuple[tuple[int, ...], int]  # lengths in a sequence, and how often it occurs


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram; equal sequences are kept as one pattern."""
    open_by_space: dict[int, list[Pattern]] = {}
    spaces: list[int] = []

    def put(pattern: tuple[int, ...], repeats: int, space: int) -> None:
        if space not in open_by_space:
            bisect.insort(spaces, space)
        open_by_space.setdefault(space, []).append((pattern, repeats))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                pattern, repeats = open_by_space[space].pop()
                if not open_by_space[space]:
                    del open_by_space[space], spaces[at]
            else:
                space, pattern, repeats = capacity, (), left
            fit = min(space // length, left)
            used = min(repeats, left // fit)
            put(pattern + (length,) * fit, used, space - fit * length)
            if pattern and repeats > used:
                put(pattern, repeats - used, space)
            left -= used * fit
    return [p for patterns in open_by_space.values() for p in patterns]


def _fillings(
    lengths: list[int], counts: dict[int, int], room: int, waste: int, effort: list[int]
) -> Iterator[tuple[int, ...]]:
    """Undominated sets of pieces that leave at most ``waste`` of ``room``, those that leave less first.

    A set is dominated if a piece still fits into what it leaves, or could take
    the place of a shorter one in it. Sets are looked for only as they are asked
    for. Each step taken lowers ``effort``, and nothing else ends the search.
    """
    above, limit = -1, 0
    while above < waste:
        stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
        while stack:
            if effort[0] <= 0:
                return
            effort[0] -= 1
            at, space, chosen = stack.pop()
            at = bisect.bisect_left(lengths, -space, lo=at, key=neg)
            if at == len(lengths):
                if above < space <= limit and not _dominated(lengths, counts, chosen, space):
                    yield chosen
                continue
            length = lengths[at]
            for n in range(min(counts[length], space // length) + 1):
                stack.append((at + 1, space - n * length, chosen + (length,) * n))
        above, limit = limit, min(waste, 2 * limit + 1)


def _dominated(lengths: list[int], counts: dict[int, int], chosen: tuple[int, ...], space: int) -> bool:
    free = [x for x in lengths if counts[x] > chosen.count(x)]
    return any(0 <= x - old <= space and x > old for old in {0, *chosen} for x in free)


def complete(counts: dict[int, int], capacity: int, waste: int, effort: list[int]) -> list[Pattern] | None:
    """A packing that wastes at most ``waste`` in all, or None if none is found with ``effort[0]`` steps."""

    def branches(left: dict[int, int], spare: int) -> Iterator[tuple[int, ...]]:
        lengths = sorted(left, reverse=True)
        rest = left | {lengths[0]: left[lengths[0]] - 1}
        for filling in _fillings(lengths, rest, capacity - lengths[0], spare, effort):
            yield (lengths[0], *filling)

    stack = [(counts, waste, branches(counts, waste))]
    done: list[Pattern] = []
    while stack and effort[0] > 0:
        left, spare, options = stack[-1]
        pattern = next(options, None)
        if pattern is None:
            stack.pop()
            if done:
                done.pop()
            continue
        unused = capacity - sum(pattern)
        used = {x: pattern.count(x) for x in pattern}
        repeats = min(left[x] // n for x, n in used.items())
        if unused:
            repeats = min(repeats, spare // unused)
        rest = {x: n - repeats * used.get(x, 0) for x, n in left.items()}
        rest = {x: n for x, n in rest.items() if n}
        done.append((pattern, repeats))
        if not rest:
            return done
        spare -= repeats * unused
        stack.append((rest, spare, branches(rest, spare)))
    return None


def sequence_patterns(counts: dict[int, int], capacity: int, effort: int = 100_000) -> list[Pattern]:
    """Patterns that hold every piece of the histogram in as few sequences as
    ``effort`` search steps find."""
    plan, steps = best_fit(counts, capacity), [effort]
    total = sum(length * n for length, n in counts.items())
    while (used := sum(n for _, n in plan)) > -(-total // capacity):
        # One sequence fewer leaves this much room for waste.
        better = complete(counts, capacity, (used - 1) * capacity - total, steps)
        if better is None:
            break
        plan = better
    return plan


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each one's ``length`` fits.

    Lengths must be from 1 to ``capacity``. Offsets leave no gap and sequence
    ids count from 0. ``order`` names columns that tell different pieces apart.
    ``pieces`` is read twice and must not change in between.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(x is None or not 0 < x <= capacity for x in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, repeats in sequence_patterns(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    codes = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy()
            row = table[np.searchsorted(codes, (batch.column("length").to_numpy() << 48) + number, side="right") - 1]
            kept = [c for c in batch.schema.names if c != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                names=[*kept, "sequence_id", "offset"],
            )

    rows = numbered(pieces.withColumn("length", F.col("length").cast("bigint")), "length", order, "_number")
    schema = pieces.withColumn("length", F.col("length").cast("bigint")).schema.add("sequence_id", "long").add("offset", "long")
    return rows.select(*pieces.columns, "_number").mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence from placed pieces with ``ids``: its ids and the documents in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    grouped = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    spans = F.transform("parts", lambda p: p.dropFields("ids"))
    return grouped.select("sequence_id", ids.alias("ids"), spans.alias("documents"))
