"""Run-length encoding of a sparse table block, with rows reordered to cluster equal values."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from macrofeeds.llm import ragged


class Runs(NamedTuple):
    """A run-length encoded column: run i has `values[i]` and ends before row `ends[i]`."""

    ends: np.ndarray
    values: np.ndarray

    def distance(self, other: "Runs") -> int:
        """Return the L1 distance to `other`, computed per pair of overlapping runs, not per row."""
        ends = np.union1d(self.ends, other.ends)
        left, right = (
            runs.values[np.searchsorted(runs.ends, ends)] for runs in (self, other)
        )
        return int(np.abs(left - right) @ np.diff(ends, prepend=0))


def clustered(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return new row indices for the cells of a sparse table, so that its columns have long runs.

    Rows are sorted lexicographically, with the lowest-cardinality columns first; see
    Lemire and Kaser, "Reordering Columns for Smaller Indexes" (2011). Every row must have a cell.
    """
    cardinalities = np.bincount(np.unique(np.stack([columns, values]), axis=1)[0])
    column_ranks = np.argsort(np.argsort(cardinalities, kind="stable"))[columns]
    cells = np.stack([column_ranks, values], axis=1)[np.lexsort((column_ranks, rows))]
    bounds = 2 * ragged.sizes_to_bounds(np.bincount(rows))
    sort_keys = ragged.to_binary(cells.astype(">i8").ravel(), bounds)
    return np.argsort(pc.sort_indices(sort_keys).to_numpy())[rows]


def run_length_encode(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, defaults: np.ndarray
) -> tuple[Runs, np.ndarray]:
    """Return the concatenated runs of all columns and the bounds of each column's runs.

    Missing cells take their column's value in `defaults`. The dense table is never materialized.
    """
    n_rows = int(rows.max()) + 1
    cell_offsets = columns * n_rows + rows
    column_offsets = np.arange(len(defaults) + 1) * n_rows
    starts = np.unique(
        np.concatenate([column_offsets, cell_offsets, cell_offsets + 1])
    )[:-1]
    run_values = defaults[starts // n_rows]
    run_values[np.searchsorted(starts, cell_offsets)] = values
    change_indices = ragged.find_run_starts(
        run_values, np.searchsorted(starts, column_offsets)
    )
    starts = starts[change_indices]
    run_values = run_values[change_indices]
    ends = np.append(starts[1:], column_offsets[-1]) - starts // n_rows * n_rows
    return Runs(ends, run_values), np.searchsorted(starts, column_offsets)
