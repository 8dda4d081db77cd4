"""Idempotent batch jobs. Each takes a warehouse, its inputs and the run time, and writes tables."""
