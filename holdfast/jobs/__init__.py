"""Batch jobs that write their results to an output directory. All are safe to rerun."""
