"""SQL expression builders for processing arrays and long strings within a row, without Python UDFs."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Return a SQL expression that evaluates ``body`` with each name bound, in order, to a value computed once.

    A column is not sufficient, because the optimiser may inline it into a lambda and recompute it per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def exclusive_scan(array_sql: str, merge_sql: str = "so_far + item") -> str:
    """Return a SQL expression for the exclusive scan of an integer array, starting at 0 (prefix sums by default).

    ``merge_sql`` must be associative. The array is aggregated in blocks, since repeated appends would be quadratic.
    """

    def aggregate_sql(items: str, initial: str = "0") -> str:
        return f"aggregate({items}, {initial}, (so_far, item) -> {merge_sql})"

    block_scan_sql = aggregate_sql(
        "slice(_items, _at - _at % _width + 1, _at % _width)",
        "_before[int(_at DIV _width)]",
    )
    return let(
        f"transform(_items, (_item, _at) -> {block_scan_sql})",
        _items=array_sql,
        _width="int(cbrt(size(_items))) + 4",
        _blocks=f"transform(sequence(0, size(_items), _width), _at -> {aggregate_sql('slice(_items, _at + 1, _width)')})",
        _before=f"transform(_blocks, (_block, _at) -> {aggregate_sql('slice(_blocks, 1, _at)')})",
    )


def encode_fixed_width(text: str) -> str:
    """Return a SQL expression that encodes ``text`` as UTF-32, giving :func:`slice_fixed_width` random access."""
    return f"encode({text}, 'UTF-32')"


def slice_fixed_width(encoded: str, start: str, end: str) -> str:
    """Return a SQL expression for the zero-based code points ``[start, end)`` of :func:`encode_fixed_width` output."""
    # The decoder strips one leading byte-order mark, so prepend one to preserve any that belongs to the text.
    return f"decode(concat(X'0000FEFF', substring({encoded}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))), 'UTF-32')"
