"""Composable transformations that take and return DataFrames.

Terms used throughout this package:

- *sides*: the union of two snapshots in one DataFrame, distinguished by the boolean ``on_latest`` column.
- *variables*: the names of the feature columns being analysed.
- *slot*: a variable's index in that list. Rows are grouped by slot, which is cheaper to hash and
  shuffle than a name, and the ``variable`` column is added after aggregation.
- *by*: additional grouping columns that separate independent analyses within one job.
"""
