"""Inputs: text and table sources (``lines``), field splitting and line
outcomes (``fields``), zip/tar/gzip readers (``archives``) and
order-preserving compaction of text files (``compaction``)."""
