"""eventide: behavioural analytics and change-fed warehouse jobs on Spark.

The package is a library of DataFrame functions.  ``sources`` reads raw tables
and logs, ``operators`` holds reusable relational, window, join and pattern
operators, ``functions`` holds column expressions, ``plans`` composes them into
the reports, ``streaming`` runs the continuous forms, and ``sinks`` writes and
upserts results.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
