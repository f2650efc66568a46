"""Connected components of a dense matrix of links, within a task."""

from __future__ import annotations

import numpy as np


def dense_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    n = len(linked)
    roots = np.arange(n)
    while True:
        least = np.minimum(roots, np.where(linked, roots, n).min(axis=1, initial=n))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least
