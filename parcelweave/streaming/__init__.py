"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the files added since its last run with the same output folder and returns the
stored table. If ``every`` sets a trigger interval, such as ``"5 minutes"``, it keeps running.
"""
