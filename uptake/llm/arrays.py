"""Small NumPy steps that several operators use inside their tasks."""

import numpy as np


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start` to `start + size - 1`, one range after another."""
    ends = sizes.cumsum()
    shifts = (starts - ends + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs that begin wherever `opens` is true."""
    starts = opens.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(opens)
    return starts, ends - starts
