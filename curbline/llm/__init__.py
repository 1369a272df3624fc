"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames and documents how it handles nulls, empty values,
duplicates and ties. All operators process texts of any length without truncation and return an
empty result for empty input. Operators that add columns overwrite input columns of the same name
and pass all others through. :mod:`curbline.llm.jobs` applies the operators to the tables in a data
directory.
"""
