"""Batch jobs. Each reads its input, composes operators, and writes tables, reports and model artifacts."""
