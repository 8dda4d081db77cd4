"""Streaming versions of the loads and monitors. Each function starts a query that keeps a warehouse table up to date.

Backfills and late events can be arbitrarily old, so no query uses a watermark, and every merge produces the same table
regardless of input order or batch boundaries. Merges are idempotent, so replaying a batch after a restart is safe.
"""
