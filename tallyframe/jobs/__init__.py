"""Batch jobs that run operators and publish tables and reports to an output directory."""
