"""Right-closed binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by the bin ``(edges[i], edges[i+1]]`` it falls in. The last
    edge may be ``float('inf')``. Values at or below the first edge, or NULL,
    get NULL. (Spark ML's ``Bucketizer`` is left-closed, hence this.)"""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = c > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
