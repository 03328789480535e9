"""Transformations from raw exports to the seven clean warehouse tables."""
