"""Operators that prepare text corpora for language models.

Each module holds one operator: a function of DataFrames with its own parameters, and a ``*_job`` of
``(spark, folder)`` that applies it to the tables of a folder. All of them score, mark or rewrite whole
texts, treat a null text as empty, and return one row per input row unless their docstring says otherwise.
"""
