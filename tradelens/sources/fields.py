"""From raw feed lines to positional trade fields.

A feed line is ten ``;``-separated fields with no quoting:
``country;year;comm_code;commodity;flow;price;weight_kg;quantity_name;amount;category``.
Splitting follows ``String.split(";")``: trailing empty fields vanish, so a
line with an empty last field is nine wide and one ending in ``;;`` is still
ten wide. Any line starting with ``Country`` is a header, wherever it sits.

Fields stay text here; each query decides how to trim and parse them,
because the reports disagree on that and a shared cleaned table would
change their answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_NAMES: tuple[str, ...] = (
    "country",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "price",
    "weight_kg",
    "quantity_name",
    "amount",
    "category",
)
WIDTH = len(FIELD_NAMES)
HEADER_PREFIX = "Country"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Split on ';' and drop trailing empty fields, as ``String.split`` does."""
    return F.split(F.rtrim(_col(value), F.lit(";")), ";", -1)


def is_header(value: Column | str) -> Column:
    return _col(value).startswith(HEADER_PREFIX)


def field_count(value: Column | str) -> Column:
    """Number of fields after splitting; 0 when only separators remain."""
    stripped = F.rtrim(_col(value), F.lit(";"))
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, ";", -1)))


def rejection_reason(value: Column | str) -> Column:
    """'header', 'empty', 'width', or NULL for a data row."""
    v = _col(value)
    return (
        F.when(is_header(v), F.lit("header"))
        .when(v == "", F.lit("empty"))
        .when(field_count(v) != WIDTH, F.lit("width"))
    )


def data_rows(
    lines: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = FIELD_NAMES,
    value_col: str = "value",
) -> DataFrame:
    """Data rows of ``lines`` with the named raw fields as text columns.

    ``keep`` names columns of ``lines`` to carry along (source position,
    landing time). Only the requested ``fields`` are projected, so later
    stages never carry the long commodity text unless asked.
    """
    parts = split_fields(F.col(value_col))
    split = lines.select(*keep, F.col(value_col).alias("_value"), parts.alias("_f"))
    good = split.where(~is_header("_value") & (F.size("_f") == WIDTH))
    index = {name: i for i, name in enumerate(FIELD_NAMES)}
    return good.select(*keep, *[F.get("_f", index[n]).alias(n) for n in fields])


def data_rows_with_value(
    lines: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """As :func:`data_rows`, also keeping the raw ``value``."""
    parts = split_fields(F.col("value"))
    split = lines.select(*keep, F.col("value"), parts.alias("_f"))
    good = split.where(~is_header("value") & (F.size("_f") == WIDTH))
    index = {name: i for i, name in enumerate(FIELD_NAMES)}
    return good.select(*keep, "value", *[F.get("_f", index[n]).alias(n) for n in fields])


# The same rules in DuckDB SQL, for reference queries that check the Spark
# jobs. Lists are 1-based there.


def sql_jtrim(expr: str) -> str:
    """DuckDB: strip U+0000..U+0020 from both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def sql_java_double(t: str) -> str:
    """DuckDB: already-trimmed text as a Java double, NULL when not a Java number."""
    number = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?NaN') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({t}, '[+]?Infinity') THEN 'Infinity'::DOUBLE "
        f"WHEN {t} = '-Infinity' THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_full_match({t}, '{number}') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END)"
    )


def sql_data_rows(keep: str = "") -> str:
    """DuckDB CTE ``d``: data rows of ``trade_lines``.

    Columns: the ten raw fields, ``t_<field>`` trimmed, and ``price_num``,
    ``amount_num``, ``weight_num`` parsed as Java doubles; plus ``keep``.
    """
    extra = f"{keep}, " if keep else ""
    raw = ", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(FIELD_NAMES))
    trimmed = ", ".join(f"{sql_jtrim(name)} AS t_{name}" for name in FIELD_NAMES)
    parsed = ", ".join(
        f"{sql_java_double('t_' + name)} AS {short}_num"
        for name, short in (("price", "price"), ("amount", "amount"), ("weight_kg", "weight"))
    )
    split = (
        f"SELECT {extra}value, string_split(rtrim(value, ';'), ';') AS f FROM trade_lines "
        f"WHERE NOT starts_with(value, '{HEADER_PREFIX}')"
    )
    fields = f"SELECT {extra}value, {raw} FROM ({split}) WHERE len(f) = {WIDTH}"
    with_trim = f"SELECT *, {trimmed} FROM ({fields})"
    return f"d AS (SELECT *, {parsed} FROM ({with_trim}))"
