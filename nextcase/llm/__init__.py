"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. See `nextcase.llm.queries` for an example of each operator.
"""
