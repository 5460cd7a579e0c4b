"""Structured Streaming jobs over the submission and edit streams.

Every job reads its table as a stream with an explicit schema, keeps its state
in the checkpoint folder and writes each micro-batch through an idempotent sink,
so a job can stop at any time and resume without losing or repeating rows.
"""
