"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; :mod:`feeledger.llm.queries` wires
them to a folder of stored tables. Nothing else in the library imports this package.
"""
