"""Operators that prepare text corpora for training language models.

Every module holds one operator with its own parameters and outputs;
``contrail.llm.queries`` applies them to the landed tables.
"""
