"""Preparing text and vectors for training language models.

Quality rules and a quality classifier, main-text extraction, near-duplicate
grouping, source mixing, packing, token files, web archives, host reputation
and nearest-neighbour search. Each module holds one operator that takes and
returns DataFrames; ``queries`` applies them to the tables of a folder.
"""
