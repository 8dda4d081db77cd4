"""Deterministic forecasting, risk and segmentation models trained on warehouse data.

`weekly` is the output of `operators.facts.weekly_sales`, and `stock` is a table of daily snapshots.
"""
