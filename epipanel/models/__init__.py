"""Regression models and diagnostics.

Spark aggregates the rows into a few sums per column pair. The resulting system is solved locally,
and its size depends on the number of predictors, never on the number of rows or entities.
"""
