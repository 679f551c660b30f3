"""Batch jobs.

Each job takes a SparkSession and a source (see ``Inputs.of``) and returns a DataFrame. Jobs that can
be expressed in SQL have a ``.sql`` file of the same name alongside them.
"""
