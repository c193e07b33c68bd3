"""Readers for extracts, rates and boundaries, and writers for datasets and reports."""
