"""Number parsing and printing with Java's rules, as column expressions.

A measure is valid when ``Double.parseDouble`` accepts its trimmed text:
optional sign, digits with an optional point, optional exponent, optional
``d``/``f`` suffix, a hexadecimal float, or ``NaN``/``Infinity`` spelled
exactly. Spark's string-to-double cast calls the same parser, and
additionally accepts ``inf``, ``infinity`` and ``nan`` in any case; those
extra spellings are rejected here so results do not depend on the engine.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import _col, jtrim


def java_double(c: Column | str) -> Column:
    """Parse text as a Java double; NULL when empty or not a Java number.

    The cast trims U+0000..U+0020 itself, as Java does. The text is cast
    once: expressions built on this one are often copied into several
    filters, so its own size matters.
    """
    text = _col(c)
    parsed = text.try_cast("double")
    # Only spelled-out values contain an 'n' ('NaN' and 'Infinity', and the
    # engine's extra 'inf' and 'nan'); numeric literals, hexadecimal ones
    # included, never do. Overflowing literals still parse to Infinity.
    spelled = text.contains("n") | text.contains("N")
    exact = jtrim(text).rlike("^[+-]?(NaN|Infinity)$")
    return F.when(spelled & ~exact, F.lit(None).cast("double")).otherwise(parsed)


def measure_status(c: Column | str) -> Column:
    """'empty', 'ok' or 'invalid' for a measure's text."""
    text = _col(c)
    return (
        F.when(jtrim(text) == "", F.lit("empty"))
        .when(java_double(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def strict_double(c: Column | str, what: str = "number") -> Column:
    """Parse as :func:`java_double`, failing the query on unparsable text.

    Apply it only after every filter: the error is raised for each row that
    reaches the expression, so a bad number in an excluded row is harmless
    only if the row is gone by then.
    """
    text = _col(c)
    parsed = java_double(text)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'")))
    )


def is_finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite (NULL for NULL).

    ``x * 0`` is 0 exactly for finite ``x`` and NaN otherwise; the value is
    referenced once.
    """
    return (c * F.lit(0.0)) == F.lit(0.0)


def finite_double(c: Column | str) -> Column:
    """:func:`java_double`, keeping only finite values."""
    parsed = java_double(c)
    return F.when(is_finite(parsed), parsed)


def shortest_double_text(value: float | None) -> str | None:
    """A double in Java's form, with the fewest digits that read back exactly."""
    if value is None:
        return None
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    shortest = Decimal(repr(value)).normalize()
    if len(shortest.as_tuple().digits) == 1:
        # Two digits are printed anyway, so they may as well be the nearest.
        shortest = Decimal(f"{value:.1e}").normalize()
    sign, digits, exponent = shortest.as_tuple()
    figures = "".join(map(str, digits))
    point = len(figures) + exponent  # digits before the decimal point
    minus = "-" if sign else ""
    if value == 0 or -3 < point <= 7:
        padded = figures.rjust(len(figures) - min(point - 1, 0), "0").ljust(point, "0")
        whole = max(point, 1)
        return f"{minus}{padded[:whole]}.{padded[whole:] or '0'}"
    return f"{minus}{figures[0]}.{figures[1:] or '0'}E{point - 1}"


def java_double_text(c: Column | str) -> Column:
    """Print a double in Java's form: '150.0', '1.0E7', 'NaN'; 'null' for NULL.

    Spark's own cast prints a digit too many for some large values, so report
    lines, of which there is one per key, are printed by a small function.
    """

    def printed(values: pa.Array) -> pa.Array:
        return pa.array(map(shortest_double_text, values.to_pylist()), pa.string())

    return F.coalesce(F.arrow_udf(printed, "string")(_col(c).cast("double")), F.lit("null"))


def four_digit_year(c: Column | str) -> Column:
    """The text as INT when it is exactly four ASCII digits, else NULL."""
    text = _col(c)
    return F.when(text.rlike("^[0-9]{4}$"), text.try_cast("int"))


def evaluate_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Project ``keep`` plus ``columns``, evaluating each expression once per row.

    Catalyst pushes a filter below the projection that defines a column and
    copies the column's expression into the filter, once per reference: a
    parsed price tested for NULL and sign would be parsed three times. A
    one-row generator computes the expressions once; filters on them stay
    above it, while filters on ``keep`` columns still reach the scan.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*keep, F.inline(packed))
