"""Preparing text corpora for language-model training: deduplication, filtering, scoring, encoding, packing.

Each module holds one operator, a function from DataFrames to a DataFrame;
``queries`` applies them to the tables in a folder.  Steps that run in Python
workers need this package on the executors (installed, or sent along with
``--py-files``).
"""
