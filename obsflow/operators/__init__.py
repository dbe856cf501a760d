"""DataFrame -> DataFrame operators of the observation pipeline.

Every operator is a pure function of its input DataFrames: no actions, no
session creation, no environment reads.  They work unchanged on batch and
streaming DataFrames unless their docstring says otherwise.
"""
