"""Batch jobs that write tables. Each takes its inputs and locations as arguments."""
