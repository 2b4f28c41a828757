"""Structured Streaming jobs that update tables incrementally.

Each job takes streaming DataFrames and returns writers that are ready to start, so the caller
chooses the source and the trigger. Late-arriving rows are never dropped.
"""
