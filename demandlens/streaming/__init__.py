"""Incremental upkeep of the weekly tables as raw files keep arriving."""
