"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames;
:mod:`brightwork.llm.queries` applies them to a folder of tables.  Nothing else
in the library imports this package.
"""
