"""Test traversal of a stored decision tree."""

import numpy as np

from pixelgrove.operators.forest_model import Bins, descend

LEVELS = 20


def test_traversal_stops_reading_rows_that_reached_a_leaf():
    read_counts = []

    class SpyArray(np.ndarray):
        def take(self, offsets):
            read_counts.append(len(offsets))
            return np.asarray(self).take(offsets)

    # Node n routes bin n to its left leaf and all higher bins to node n + 1.
    skewed_tree = {
        "feature": np.zeros(LEVELS, int),
        "cut": np.arange(LEVELS),
        "grows": np.array([False, True] * (LEVELS - 1) + [False, False]),
        "levels": LEVELS,
    }
    values = np.random.default_rng(0).permutation(
        [0] * 900 + list(range(LEVELS + 1)) * 5
    )
    binned = np.array([np.zeros_like(values), values], np.uint8).view(SpyArray)
    row_indices = np.arange(1, len(values))
    branches = descend(
        skewed_tree, Bins([np.arange(LEVELS) + 0.5]), binned, row_indices
    )
    assert list(branches) == list(np.minimum(2 * values[row_indices], 2 * LEVELS - 1))
    assert sum(read_counts) < len(row_indices) * LEVELS / 3
