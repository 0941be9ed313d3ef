"""Test helpers: DataFrame comparisons, synthetic tables and brute-force reference models."""
