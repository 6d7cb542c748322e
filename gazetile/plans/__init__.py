"""Restartable jobs that take DataFrames and stores as input and write their results to storage."""
