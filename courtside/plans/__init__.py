"""Batch jobs that write data: feed loads, models, the daily refresh, merges and exports."""
