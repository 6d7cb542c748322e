"""Structured Streaming jobs.

No job uses a watermark: late rows are always processed, and micro-batch boundaries never affect the final tables.
Each job takes a streaming DataFrame and a store, and returns the started query.
"""
