"""Batch jobs. Each composes operators, writes tables and is safe to rerun."""
