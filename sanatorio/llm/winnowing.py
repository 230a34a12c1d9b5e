"""Winnowing: fingerprints that two texts with a long enough run in common must share."""

from __future__ import annotations

import numpy as np


def window_minima(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``window`` units inside one text, and for each the unit with the least hash.

    The choice depends on the run's content alone, so equal runs anywhere
    pick the same unit.  ``first`` has each text's first unit.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.diff(first)
    left = np.repeat(first[1:], lengths) - np.arange(first[0], first[-1])
    starts = np.flatnonzero(left[:len(hashes) - window + 1] >= window)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    least = np.concatenate([views[starts[at:at + 65536]].argmin(1) for at in range(0, len(starts), 65536)] or [starts])
    return starts, starts + least
