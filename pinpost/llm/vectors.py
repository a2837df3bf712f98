"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """A batch of lists of ``size`` numbers as rows of doubles."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


def usable(name: str) -> str:
    """SQL condition: the vector is not null or empty and all its components
    are finite numbers."""
    return (f"{name} is not null and size({name}) > 0 and "
            f"forall({name}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
