"""Readers for published tables and raw files, and storage for results."""
