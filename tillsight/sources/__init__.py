"""Readers and writers: CSV exports, JSON requests, stored tables and the saved model."""
