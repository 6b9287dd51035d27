"""Preparing text corpora for language-model training: deduplication, filtering, scoring, formatting and packing.

Every operator takes and returns DataFrames; ``queries`` holds the named reports over a folder of tables.
"""
