"""Batch jobs: each reads its inputs, writes datasets and reports to an output directory and can be rerun."""
