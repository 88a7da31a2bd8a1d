"""Utilities for exact, parallel processing of data with skewed keys."""
