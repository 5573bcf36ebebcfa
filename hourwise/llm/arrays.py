"""Numpy helpers for many short lists held in one flat array."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np


def flat(lists: Sequence[Sequence[int]]) -> np.ndarray:
    """The numbers of all lists in order."""
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    return np.repeat(start - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct numbers in ascending order."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x
