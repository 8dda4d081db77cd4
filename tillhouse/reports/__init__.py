"""Read-only summaries, audits and analytics. Each report takes DataFrames and returns a DataFrame."""
