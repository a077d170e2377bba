"""Batch jobs that write tables: loads, backfills, merges and clean-ups."""
