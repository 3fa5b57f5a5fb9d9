"""settlekit: payment reconciliation on Spark.

Transactions are checked against bank settlements. The package loads source
tables incrementally, streams landed files into append-only silver tables,
folds change feeds into latest-state facts (type 1) and versioned dimensions
(type 2), pairs each transaction with its settlements within an amount
tolerance and reports on the outcome.

Subpackages:

- ``functions``: column expressions (hash keys, email check, day and hour
  differences, exact percentages).
- ``sources``: table reads, JDBC and file sources, landing and high-water marks.
- ``operators``: DataFrame-to-DataFrame building blocks (change capture,
  matching, quality checks, sketches, graph and assignment jobs, models).
- ``plans``: the named jobs, each a function of ``(spark, root)`` where
  ``root`` is the folder holding the feed tables.
- ``streaming``: Structured Streaming jobs over landed files.
"""

from settlekit.rules import MatchRules, TableSpec, DEFAULT_RULES, TABLE_SPECS

__all__ = ["MatchRules", "TableSpec", "DEFAULT_RULES", "TABLE_SPECS"]
