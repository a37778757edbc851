"""Reusable relational building blocks."""

from ballpark.operators.joins import bounded
from ballpark.operators.materialize import materialize
from ballpark.operators.rank import best_in_group, rank_in_group

__all__ = ["best_in_group", "bounded", "materialize", "rank_in_group"]
