"""SQL expressions for node impurity, computed from per-class counts.

Each measure is weighted by row count, so the two sides of a split can be summed directly.
"""

from __future__ import annotations

from collections.abc import Sequence


def _x_log2_x(count: str) -> str:
    return f"({count}) * log2(greatest({count}, 1))"


def entropy_mass(counts: Sequence[str]) -> str:
    """Return an expression for base-2 entropy multiplied by the row count."""
    return f"({_x_log2_x(' + '.join(counts))} - ({' + '.join(map(_x_log2_x, counts))}))"


def gini_mass(counts: Sequence[str]) -> str:
    """Return an expression for Gini impurity multiplied by the row count."""
    total = " + ".join(counts)
    sum_of_squares = " + ".join(f"double({count}) * ({count})" for count in counts)
    return f"({total} - ({sum_of_squares}) / greatest({total}, 1))"


WEIGHTED_IMPURITY = {"entropy": entropy_mass, "gini": gini_mass}
