"""Distributed operators: upserts, the row index, size-checked joins, aggregates, sketches, fits."""
