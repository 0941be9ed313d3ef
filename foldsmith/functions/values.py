"""SQL expressions over named numeric columns: null handling, bounds checks, binning and deterministic shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from foldsmith.functions.sql import array_expr, count_true, literal, quoted


def finite(name: str) -> str:
    """Cast the column to double, replacing NaN and infinite values with null.

    Spark sorts NaN above every number, so a single NaN would shift quartiles and turn means into NaN.
    """
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def vector(names: Sequence[str]) -> str:
    """Assemble the columns into an array of doubles, with null for missing or non-finite values."""
    return array_expr(map(finite, names))


def count_nulls(names: Sequence[str]) -> str:
    """Count the nulls across the given columns in each row."""
    return count_true(f"{quoted(name)} IS NULL" for name in names)


def first_null_column(names: Sequence[str]) -> str:
    """Return the name of the first null column in each row, or null if there is none."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {quoted(name)} IS NULL THEN {literal(name)}" for name in names
        )
        + " END"
    )


def null_if_below(name: str, lower_bound: float) -> str:
    """Replace values below the lower bound with null."""
    return f"if({quoted(name)} >= {literal(lower_bound)}, {quoted(name)}, NULL)"


def count_below_bounds(lower_bounds: Mapping[str, float]) -> str:
    """Count the columns in each row that are strictly below their lower bound."""
    return count_true(
        f"{quoted(name)} < {literal(bound)}" for name, bound in lower_bounds.items()
    )


def binarise(name: str, threshold: float) -> str:
    """Map values at or above the threshold to 1 and those below it to 0, preserving nulls."""
    return f"int({quoted(name)} >= {literal(threshold)})"


def bin_index(name: str, edges: Sequence[int]) -> str:
    """Truncate the value toward zero and return the zero-based index of its right-closed bin ``(a, b]``.

    Missing and out-of-range values map to null.
    """
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(
            f"interval edges must be two or more ascending numbers, not {list(edges)}"
        )
    truncated = f"try_cast({quoted(name)} AS BIGINT)"
    when_clauses = " ".join(
        f"WHEN {truncated} <= {high} THEN {index}"
        for index, high in enumerate(edges[1:])
    )
    return f"CASE WHEN {truncated} <= {edges[0]} THEN NULL {when_clauses} END"


def grid_cell(name: str, cells_per_unit: float) -> str:
    """Return the value's grid cell index. Rounds first so floating-point error does not put 0.29 * 100 in cell 28."""
    return f"floor(round({quoted(name)} * {literal(cells_per_unit)}, 6))"


def shuffle_key(id_column: str, seed: int) -> str:
    """Build a pseudo-random sort key that is reproducible across engines and independent of partitioning."""
    return f"md5(concat({literal(str(seed))}, string({quoted(id_column)})))"


def hash_block(id_column: str, num_blocks: int, seed: int) -> str:
    """Assign a deterministic block number by hashing only the row's id and the seed."""
    if num_blocks < 1:
        raise ValueError(f"there must be at least one block, not {num_blocks}")
    return f"int(pmod(xxhash64({literal(seed)}, {quoted(id_column)}), {num_blocks}))"
