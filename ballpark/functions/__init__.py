"""Column expressions shared by the plans."""

from ballpark.functions import indicators, metrics, teams

__all__ = ["indicators", "metrics", "teams"]
