"""Operators: DataFrame-in, DataFrame-out building blocks for the jobs."""
