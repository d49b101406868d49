"""Index arithmetic on consecutive runs of a flat array, which is how Arrow stores nested values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = run_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def concat_runs(
    values: pa.Array, sizes: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Concatenate the string or binary values in each run, delimited by ``separator``."""
    return pc.binary_join(
        pa.ListArray.from_arrays(run_offsets(sizes), values), separator
    )
