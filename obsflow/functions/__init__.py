"""Column expressions: JSON message decoding, time handling, labels, checks.

Everything here builds ``Column`` expressions from Spark's built-in
functions, so they stay inside whole-stage code generation and work the same
on batch and streaming DataFrames.
"""
