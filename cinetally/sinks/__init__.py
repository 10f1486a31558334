"""Sinks that write results as text reports."""
