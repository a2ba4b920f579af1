"""Streaming jobs that incrementally update tables as input arrives.

Each job reads the input that has arrived since its last run with the same ``out_dir``, merges the result
into its stored table and returns that table. Publications can arrive months late and out of order, so
no job uses a watermark and late data is never dropped.
"""
