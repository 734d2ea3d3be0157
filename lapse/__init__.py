"""Churn scoring from activity gaps, as Spark DataFrame jobs.

Each user's active days become a histogram of the silent gaps between them
(build); a period's histogram is folded into the user's history (update); and
the user's current silence is compared with their own past gaps to give a
churn probability and a risk tier (score).  Everything is a lazy DataFrame
plan of built-in Spark SQL expressions.
"""

__version__ = "0.1.0"
