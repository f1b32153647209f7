"""Exchange clustering: move each word to the class that maximizes the class bigram likelihood.

The objective is from Kneser and Ney (1993), and the work is distributed as in Uszkoreit and Brants
(2008). The bigram table stays on the cluster, partitioned by word. Each task reassigns some of its
words using a local copy of the small class bigram table, which is recomputed after every pass.

Words are represented by integer *unit* IDs. Unit 0 is the text boundary, the only unit in class 0.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tallies import iter_slices
from holdfast.llm.tasks import Columns, map_batches
from holdfast.llm.words import run_start_mask

BOUNDARY = 0

# Tasks cannot see each other's updates, so only 1 / PASSES_PER_SWEEP of the units may move per pass.
PASSES_PER_SWEEP = 2

_UNITS_PER_SLICE = 32


def bigram_cells(left: np.ndarray, right: np.ndarray, num_units: int) -> np.ndarray:
    """Return two cell indices per bigram. Each unit's row holds successors, then predecessors."""
    return np.concatenate(
        [left * (2 * num_units) + right, right * (2 * num_units) + num_units + left]
    )


def slice_cells(num_units: int) -> int:
    """Return a slice size for the bigram counts that never splits a unit's row."""
    return _UNITS_PER_SLICE * 2 * num_units


def cluster_units(
    bigrams: DataFrame, num_units: int, num_classes: int, num_sweeps: int
) -> np.ndarray:
    """Return the class of each unit, given materialized counts of `bigram_cells`.

    Units are initially assigned round-robin to classes 1 to `num_classes` - 1. A pass is discarded
    unless its combined moves improve the likelihood, so the likelihood never decreases.
    """
    assignment = np.r_[BOUNDARY, 1 + np.arange(num_units - 1) % (num_classes - 1)]
    class_counts = class_bigrams(bigrams, assignment, num_classes)
    for iteration in range(num_sweeps * PASSES_PER_SWEEP):
        proposal = _run_exchange_pass(
            bigrams, assignment, class_counts, iteration % PASSES_PER_SWEEP
        )
        proposal_counts = class_bigrams(bigrams, proposal, num_classes)
        if log_likelihood(proposal_counts) > log_likelihood(class_counts):
            assignment = proposal
            class_counts = proposal_counts
    return assignment


def class_bigrams(
    bigrams: DataFrame, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return a matrix whose entry (i, j) counts how often class i is followed by class j."""

    def count_class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_classes * num_classes)
        for _, cells, cell_counts in iter_slices(batches):
            left, right = np.divmod(cells, 2 * len(assignment))
            is_successor = right < len(assignment)
            pairs = (
                assignment[left[is_successor]] * num_classes
                + assignment[right[is_successor]]
            )
            counts += np.bincount(pairs, cell_counts[is_successor], len(counts))
        yield {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(bigrams, count_class_pairs, "pair long, count double")
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    class_counts = np.zeros(num_classes * num_classes)
    class_counts[totals["pair"].to_numpy()] = totals["count"].to_numpy()
    return class_counts.reshape(num_classes, num_classes)


def log_likelihood(class_counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _x_log_x(class_counts).sum() - 2 * _x_log_x(class_counts.sum(axis=1)).sum()


def insertion_gains(
    class_counts: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the `log_likelihood` gain from adding an unassigned unit to each class.

    `outgoing` and `incoming` count, by class, how often the unit precedes and follows other units,
    respectively. `self_loops` counts how often it follows itself.
    """
    baseline = _x_log_x(class_counts)
    diagonal = class_counts.diagonal()
    totals = class_counts.sum(axis=1)
    row_gains = (_x_log_x(class_counts + outgoing) - baseline).sum(axis=1)
    column_gains = (_x_log_x(class_counts + incoming[:, None]) - baseline).sum(axis=0)
    diagonal_correction = (
        _x_log_x(diagonal + outgoing + incoming + self_loops)
        - _x_log_x(diagonal + outgoing)
        - _x_log_x(diagonal + incoming)
        + baseline.diagonal()
    )
    totals = totals + incoming
    unigram_delta = _x_log_x(totals + outgoing.sum() + self_loops) - _x_log_x(totals)
    return row_gains + column_gains + diagonal_correction - 2 * unigram_delta


def _run_exchange_pass(
    bigrams: DataFrame,
    assignment: np.ndarray,
    class_counts: np.ndarray,
    pass_index: int,
) -> np.ndarray:
    def exchange_units(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        updated = assignment.copy()
        local_counts = class_counts.copy()
        for unit, neighbours, neighbour_counts in _iter_unit_rows(
            batches, len(updated)
        ):
            if unit != BOUNDARY and unit % PASSES_PER_SWEEP == pass_index:
                _reassign_unit(
                    unit, neighbours, neighbour_counts, updated, local_counts
                )
        yield {
            "unit": np.flatnonzero(updated != assignment),
            "class": updated[updated != assignment],
        }

    moves = map_batches(bigrams, exchange_units, "unit long, class long").toArrow()
    proposal = assignment.copy()
    proposal[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return proposal


def _iter_unit_rows(
    batches: Iterable[pa.RecordBatch], num_units: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for _, cells, counts in iter_slices(batches):
        unit_ids, neighbours = np.divmod(cells, 2 * num_units)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(unit_ids)), len(unit_ids)]
        ):
            yield unit_ids[start], neighbours[start:stop], counts[start:stop]


def _reassign_unit(
    unit: int,
    neighbours: np.ndarray,
    counts: np.ndarray,
    assignment: np.ndarray,
    class_counts: np.ndarray,
) -> None:
    """Move a unit to the highest-gain class, updating `assignment` and `class_counts` in place."""
    directions, neighbour_ids = np.divmod(neighbours, len(assignment))
    is_loop = neighbour_ids == unit
    by_class = np.bincount(
        directions * len(class_counts) + assignment[neighbour_ids],
        np.where(is_loop, 0, counts),
        2 * len(class_counts),
    )
    (outgoing, incoming), self_loops = (
        by_class.reshape(2, -1),
        counts[is_loop].sum() / 2,
    )

    def update_counts(sign: int) -> None:
        class_counts[assignment[unit], :] += sign * outgoing
        class_counts[:, assignment[unit]] += sign * incoming
        class_counts[assignment[unit], assignment[unit]] += sign * self_loops

    update_counts(-1)
    assignment[unit] = (
        1 + insertion_gains(class_counts, outgoing, incoming, self_loops)[1:].argmax()
    )
    update_counts(1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
