"""String functions with the semantics of the feed's producers.

Feeds were written and read by Java programs, so "trim" means
``String.trim`` (strip every code point from U+0000 to U+0020, but not
U+00A0) and "ignoring case" means ``String.equalsIgnoreCase``. Spark's own
``trim`` only strips spaces and ``lower`` folds whole strings, so both are
re-expressed here as JVM-side column expressions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points removed by Java's String.trim: U+0000 through U+0020.
JAVA_WHITESPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, as ``String.trim`` does."""
    return F.btrim(_col(c), F.lit(JAVA_WHITESPACE))


def _simple_fold(ch: str) -> str:
    """Java's ``Character.toLowerCase(Character.toUpperCase(ch))`` for one char.

    Python exposes full case mappings; where a mapping expands to several
    characters Java's one-to-one simple mapping leaves the character alone,
    except U+0130 whose simple lower-case form is 'i'.
    """
    up = ch.upper()
    if len(up) != 1:
        up = ch
    if up == "İ":
        return "i"
    low = up.lower()
    return low if len(low) == 1 else up


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters of the Basic Multilingual Plane that case folding changes.

    Built by rule from the Unicode case mappings rather than listed.
    """
    src, dst = [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _simple_fold(ch)
        if folded != ch:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def java_fold(text: str) -> str:
    """Fold a Python string the way :func:`fold_case` folds a column."""
    return "".join(_simple_fold(ch) if ord(ch) < 0x10000 else ch for ch in text)


def fold_case(c: Column | str) -> Column:
    """Per-character case fold; equal folds mean ``equalsIgnoreCase``.

    Java compares two strings of equal length character by character and
    accepts a pair when their upper-case or lower-case forms agree, which
    is exactly equality of ``lower(upper(ch))``. ``translate`` keeps the
    length and runs inside generated code.
    """
    src, dst = _fold_table()
    return F.translate(_col(c), src, dst)


def equals_ignore_case(c: Column | str, value: str) -> Column:
    """``c.equalsIgnoreCase(value)`` for a constant ``value``."""
    return fold_case(c) == F.lit(java_fold(value))
