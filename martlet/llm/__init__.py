"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a job function taking ``(spark, path)`` that applies it
to a whole table of ``path`` with production parameters.
"""
