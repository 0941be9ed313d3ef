import tracemalloc

import numpy as np

from foldsmith.models.neighbours.cells import PointIndex


def test_index_copies_high_dimensional_points_only_once():
    points = np.random.default_rng(1).normal(size=(20_000, 64))
    tracemalloc.start()
    try:
        PointIndex(points, 19)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * points.nbytes
