"""Streaming jobs. Each processes all available data, stops, and returns the current result.

Rerun a job with the same ``output_dir`` to resume from its checkpoint.
"""
