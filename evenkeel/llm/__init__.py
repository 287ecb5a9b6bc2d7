"""Operators that prepare text for training language models.

They take and return DataFrames. The rest of the library does not depend on this subpackage.
"""
