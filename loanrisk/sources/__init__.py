"""Readers for loan tables, feeds and CSV exports, and storage for results."""
