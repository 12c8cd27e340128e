"""Preparing text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame:
credential scans, token counts behind a digest cache, archive derivatives,
licence detection, SimHash near-duplicates, source mixing, byte-level BPE,
quality rules, main text of web pages and weighted fingerprints. ``jobs`` binds
them to the tables of a folder. Nothing outside this package imports it.
"""
