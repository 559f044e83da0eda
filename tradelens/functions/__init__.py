"""Column functions with the feed producers' semantics: Java trim and case
matching (``text``), Java number parsing and printing (``numbers``)."""
