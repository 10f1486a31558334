"""Batch jobs that write text reports, typed tables and incrementally updated tables."""
