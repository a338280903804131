"""Operators Spark has no built-in for, composed from DataFrame operations:
as-of lookup, splitting intervals over buckets, connected components."""

from tracelens.operators.asof import asof_lookup
from tracelens.operators.buckets import split_over_buckets
from tracelens.operators.components import connected_components

__all__ = ["asof_lookup", "connected_components", "split_over_buckets"]
