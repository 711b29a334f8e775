"""Sequence packing by non-negative least squares on the histogram of piece lengths (Krell et al., 2021).

A *pattern* is a combination of lengths packed into one sequence. All patterns of up to three pieces that exactly fill a
sequence are enumerated, and their repeat counts are fitted to approximate the histogram. The counts are rounded, and
the remaining pieces are packed with best-fit decreasing. Planning needs only the histogram, whose size is the capacity.
Spark then numbers the pieces of each length and maps each number to a sequence and offset.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.workspace import create_local_df, materialize, make_unique_name

# (piece lengths in a sequence, number of such sequences) pairs.
Plan = list[tuple[tuple[int, ...], int]]

# Above this capacity, lengths are grouped into multi-token bins, limiting the pattern count to about 350,000.
MAX_FITTED_LENGTHS = 2048
# Shards per length when numbering pieces, so that a common length doesn't skew the work onto one task.
SHARDS = 256
_WIDENINGS = 30
_GRADIENT_STEPS = 100
_TOLERANCE = 0.02


def exact_patterns(capacity: int) -> np.ndarray:
    """Return all patterns of up to three lengths that sum to ``capacity``, one per column; 0 marks an empty slot."""
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.stack([capacity - shortest - middle, middle, shortest])
    return patterns[:, patterns[0] >= middle]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared error between planned and observed length counts.

    Each iteration runs accelerated projected gradient descent on an active set of patterns. It then drops patterns
    with a zero count and, for each length with too few slots, adds a pattern that would reduce the error. This keeps
    the solution sparse enough to round.
    """
    length_mask = np.arange(len(histogram)) > 0
    active = np.flatnonzero(patterns[2] == 0)
    fitted = np.zeros(patterns.shape[1])
    rng = np.random.default_rng(0)

    def compute_residual(slots: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return length_mask * (
            histogram - np.bincount(slots.ravel(), np.tile(repeats, 3), len(histogram))
        )

    for _ in range(_WIDENINGS):
        slots, repeats = patterns[:, active], fitted[active]
        step_size = 1 / (
            length_mask * np.bincount(slots.ravel(), minlength=len(histogram))
        )[slots].sum(axis=0)
        lookahead = repeats
        for step in range(_GRADIENT_STEPS):
            previous, repeats = repeats, np.maximum(
                lookahead
                + step_size * compute_residual(slots, lookahead)[slots].sum(axis=0),
                0,
            )
            lookahead = repeats + step / (step + 3) * (repeats - previous)
        fitted[active] = repeats
        gains = compute_residual(slots, repeats)[patterns].sum(axis=0)
        candidates = np.flatnonzero((gains > _TOLERANCE) & (fitted == 0))
        if (
            not candidates.size
            and np.abs(gains[fitted > 0]).max(initial=0) <= _TOLERANCE
        ):
            break
        # Without jitter, every length would be paired with the same few lengths.
        scores = gains[candidates] * rng.random(len(candidates)) ** 4
        best_scores = np.zeros(len(histogram))
        np.maximum.at(best_scores, patterns[:, candidates].ravel(), np.tile(scores, 3))
        active = np.append(
            active[repeats > 0],
            candidates[(scores == best_scores[patterns[:, candidates]]).any(axis=0)],
        )
    return fitted


def _allocate_patterns(
    patterns: np.ndarray, repeats: np.ndarray, bin_width: int, remaining: np.ndarray
) -> Plan:
    """Allocate each pattern up to its integer repeat count, consuming pieces from ``remaining`` in place."""
    plan = []

    def find_longest_remaining(bin_idx: int) -> int:
        return next(
            (
                length
                for length in range(bin_idx * bin_width, (bin_idx - 1) * bin_width, -1)
                if remaining[length]
            ),
            bin_idx * bin_width,
        )

    for pattern_idx in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        pending = int(repeats[pattern_idx])
        while pending:
            lengths = tuple(
                find_longest_remaining(bin_idx)
                for bin_idx in patterns[:, pattern_idx].tolist()
                if bin_idx
            )
            if not (
                count := min(
                    pending,
                    *(
                        int(remaining[length]) // lengths.count(length)
                        for length in lengths
                    ),
                )
            ):
                break
            np.subtract.at(remaining, list(lengths), count)
            plan.append((lengths, count))
            pending -= count
    return plan


def best_fit(histogram: np.ndarray) -> Plan:
    """Pack pieces with best-fit decreasing, processing identical sequences as a group."""
    capacity = len(histogram) - 1
    groups = [(capacity, (), int(histogram.sum()) + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, lengths, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    lengths + (length,) * copies,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, lengths, count - num_filled))
            remaining -= num_filled * copies
    return [(lengths, count) for _, lengths, count in groups if lengths]


def plan_packing(histogram: np.ndarray) -> Plan:
    """Build a plan that packs exactly ``histogram[n]`` pieces of each length n. The last index is the capacity."""
    capacity = len(histogram) - 1
    bin_width = -(-capacity // MAX_FITTED_LENGTHS)
    patterns = exact_patterns(capacity // bin_width)
    binned_histogram = np.bincount(
        -(-np.arange(len(histogram)) // bin_width), histogram
    )[: capacity // bin_width + 1]
    repeats = fit_repeats(patterns, binned_histogram)
    plans = []
    # Rounding down leaves more pieces for best-fit to choose from, which works better when counts are small.
    for rounded in (np.rint(repeats), np.floor(repeats)):
        remaining = histogram.copy()
        plans.append(
            _allocate_patterns(patterns, rounded, bin_width, remaining)
            + best_fit(remaining)
        )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _iter_slots(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the piece number range, first sequence and offset for each run of equal lengths in a pattern."""
    next_number, first_sequence = Counter(), 0
    for lengths, count in plan:
        offset = 0
        for length, run in groupby(lengths):
            copies = len(tuple(run))
            yield length, next_number[length], next_number[
                length
            ] + copies * count, copies, first_sequence, offset
            next_number[length] += copies * count
            offset += copies * length
        first_sequence += count


def _number_by_length(pieces: DataFrame) -> DataFrame:
    """Assign each ``piece`` a zero-based ``number`` among pieces of the same ``length``."""
    preceding = (
        Window.partitionBy("length")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_offsets = (
        pieces.groupBy("length", "shard")
        .count()
        .withColumn("before", zeroifnull(F.sum("count").over(preceding)))
    )
    number = (
        col("before")
        + row_number().over(Window.partitionBy("length", "shard").orderBy("row"))
        - 1
    )
    return pieces.join(shard_offsets, ["length", "shard"]).select(
        "piece", "length", number.alias("number")
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit within ``capacity``.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns
    are overwritten; all others pass through. Every row, including duplicates, gets its own slot. Pieces of equal length
    are interchangeable, so their assignments may differ between runs. Empty input produces an empty result.
    """
    rows = pieces.select(
        struct("*").alias("piece"), col("length").cast("bigint").alias("length")
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    length = col("length")
    for valid_length, count in (
        rows.groupBy(when(length.between(1, capacity), length)).count().collect()
    ):
        if valid_length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[valid_length] = count

    # Safe to broadcast: the number of slots depends on the capacity, not on the number of pieces.
    schema = "length bigint, first bigint, end bigint, copies bigint, first_sequence bigint, first_offset bigint"
    slots = broadcast(
        create_local_df(
            pieces.sparkSession, _iter_slots(plan_packing(histogram)), schema
        )
    )
    numbered = _number_by_length(
        rows.withColumn("shard", pmod(xxhash64("row"), lit(SHARDS)))
    )
    slot_col = make_unique_name("place")
    assigned = numbered.join(slots, "length").where("number >= first AND number < end")
    sequence_id = expr("first_sequence + (number - first) DIV copies")
    offset = expr("first_offset + (number - first) % copies * length")
    assigned = assigned.select("piece.*", array(sequence_id, offset).alias(slot_col))
    return assigned.withColumns(
        {"sequence_id": col(slot_col)[0], "offset": col(slot_col)[1]}
    ).drop(slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` in order for each ``sequence_id``, keeping their ``offsets`` for attention masks."""
    ordered = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("own")
    )
    ids = aggregate("own.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids))
    return ordered.select(
        "sequence_id", ids.alias("ids"), col("own.offset").alias("offsets")
    )
