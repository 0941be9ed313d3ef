"""Memory management for long-lived Python processes."""

from __future__ import annotations

import pyarrow as pa


def release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Their allocators retain freed pages and Spark reuses workers, so each worker would otherwise stay at peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
