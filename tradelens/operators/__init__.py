"""Queries as DataFrame-to-DataFrame functions: counts, means and extremes,
analytics over aggregated keys, record-level jobs, report requests,
sketches, exact medians and fitted models."""
