"""Text corpus preparation for language model training: scanning, filtering, deduplication, mixing and packing.

Operators take and return DataFrames; :mod:`shelfwise.llm.jobs` runs them on a data directory. Unless documented
otherwise, each operator reads only the columns listed in its docstring, treats null text as an empty string and
returns no rows for empty input. Words are delimited by ASCII whitespace.
"""
