"""Composed jobs: the lazily built line model, named queries, the warehouse build."""
