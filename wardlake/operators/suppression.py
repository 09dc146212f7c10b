"""Complementary suppression: suppress additional cells of a subtotal table until none can be recovered.

Every cell is a sum of leaf (finest-grained) cells, and any linear combination of published cells is
recoverable. Spark aggregates the table, and the cells to suppress are selected on the driver: the size of
that problem depends only on the cardinality of the attributes, not on the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_count

from wardlake.errors import LakeError, VerificationError
from wardlake.operators.frames import create_small_dataframe

# Maximum number of cells collected to the driver. This caps their matrix at 512 MB.
MAX_CELLS = 8_000

# Gaussian elimination is exact modulo this prime, and products of residues fit in 64 bits.
_PRIME = 2**31 - 1


def apply_complementary_suppression(
    subtotals: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Flag the ``suppressed`` cells as ``small``, and also suppress any cell that would disclose one of them.

    ``level_no`` is a bitmask of the omitted attributes, and all remaining columns are treated as metrics.
    Leaf cells are considered for publication first, then totals from coarsest to finest. An additional cell
    is suppressed only if publishing it would disclose a small cell, which avoids over-suppression.
    """
    key_columns = ["level_no", *attributes]
    omitted_count = bit_count("level_no")
    cells = (
        subtotals.orderBy(omitted_count > 0, omitted_count.desc(), *key_columns)
        .limit(MAX_CELLS + 1)
        .collect()
    )
    if len(cells) > MAX_CELLS:
        raise LakeError(
            f"more than {MAX_CELLS} cells are too many to protect; use coarser attributes"
        )

    small_mask = np.array([cell.suppressed for cell in cells], bool)
    incidence = _build_incidence_matrix(cells, attributes)
    suppressed_mask = _select_cells_to_suppress(incidence, small_mask)
    if recoverable_count := _count_recoverable_cells(incidence, suppressed_mask):
        raise VerificationError(
            f"{recoverable_count} suppressed cells could be worked out"
        )

    metric_columns = [
        name for name in subtotals.columns if name not in (*key_columns, "suppressed")
    ]
    rows = (
        (
            *(cell[name] for name in key_columns),
            *(None if suppress else cell[name] for name in metric_columns),
            cell.suppressed,
            suppress,
        )
        for cell, suppress in zip(cells, suppressed_mask.tolist(), strict=True)
    )
    schema = subtotals.select(*key_columns, *metric_columns).schema.toDDL()
    return create_small_dataframe(
        subtotals.sparkSession, rows, f"{schema}, small boolean, suppressed boolean"
    )


def _build_incidence_matrix(
    cells: Sequence[Row], attributes: Sequence[str]
) -> np.ndarray:
    """Map each cell to the small leaf cells it sums. Other leaf cells are published, so they are not unknowns."""
    row_index_by_key = {
        (cell.level_no, *(cell[name] for name in attributes)): i
        for i, cell in enumerate(cells)
    }
    small_leaf_cells = [
        cell for cell in cells if cell.level_no == 0 and cell.suppressed
    ]
    incidence = np.zeros((len(cells), len(small_leaf_cells)), bool)
    for column_index, cell in enumerate(small_leaf_cells):
        for level in range(1 << len(attributes)):
            omitted_bits = f"{level:0{len(attributes)}b}"
            values = (
                None if bit == "1" else cell[name]
                for bit, name in zip(omitted_bits, attributes, strict=True)
            )
            incidence[row_index_by_key[level, *values], column_index] = True
    return incidence


def _select_cells_to_suppress(
    incidence: np.ndarray, small_mask: np.ndarray
) -> np.ndarray:
    """Build the suppression mask by Gaussian elimination. A cell is recoverable once its row reduces to zero."""
    residuals = incidence.astype(np.int64)
    suppressed_mask = small_mask.copy()
    for cell_index in np.flatnonzero(~small_mask):
        if residuals[cell_index].any():
            pivot = np.flatnonzero(residuals[cell_index])[0]
            pivot_row = (
                residuals[cell_index]
                * pow(int(residuals[cell_index, pivot]), -1, _PRIME)
                % _PRIME
            )
            affected_indices = np.flatnonzero(residuals[:, pivot])
            reduced_rows = (
                residuals[affected_indices]
                - residuals[affected_indices, pivot, None] * pivot_row
            ) % _PRIME
            if reduced_rows[small_mask[affected_indices]].any(axis=1).all():
                residuals[affected_indices] = reduced_rows
            else:
                suppressed_mask[cell_index] = True
    return suppressed_mask


def _count_recoverable_cells(incidence: np.ndarray, suppressed_mask: np.ndarray) -> int:
    """Count suppressed cells recoverable from published ones, using least squares as an independent check."""
    published = incidence[~suppressed_mask & incidence.any(axis=1)].T.astype(float)
    suppressed = incidence[suppressed_mask].T.astype(float)
    residuals = (
        suppressed - published @ np.linalg.lstsq(published, suppressed)[0]
        if published.size
        else suppressed
    )
    return int((np.linalg.norm(residuals, axis=0) < 1e-8).sum())
