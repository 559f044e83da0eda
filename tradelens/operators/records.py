"""Record-level jobs over the landed trade-lines table.

These work on whole rows with their source position (``source_file``,
``byte_offset``) and landing time (``landed_at``). A position identifies a
physical line: table rows that share one are copies of the same line.
Deduplicating by position hashes on both columns, so one large feed file
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import (
    evaluate_once,
    finite_double,
    four_digit_year,
    java_double,
    measure_status,
)
from tradelens.functions.text import jtrim
from tradelens.sources.fields import (
    sql_data_rows,
    sql_java_double,
    sql_jtrim,
    FIELD_NAMES,
    data_rows,
    data_rows_with_value,
    field_count,
    is_header,
    rejection_reason,
    split_fields,
    WIDTH,
)

POSITION = ["source_file", "byte_offset"]
NATURAL_KEY = ["country", "year", "comm_code", "flow"]
# Positions that a task remembers at once, at some 600 bytes each.
POSITIONS_PER_TASK = 500_000


def split_trade_fields(table: DataFrame) -> DataFrame:
    """Each data row's ten fields as written, with its source position."""
    return data_rows(table, keep=POSITION)


def rejected_line_quarantine(table: DataFrame) -> DataFrame:
    """Every row that is not a data row, with the reason and its field count."""
    reason = rejection_reason("value")
    fields = F.when(is_header("value"), F.lit(None).cast("int")).otherwise(
        field_count("value").cast("int")
    )
    tagged = table.select(*POSITION, "value", reason.alias("reason"), fields.alias("fields"))
    return tagged.where(F.col("reason").isNotNull())


def accepted_lines(table: DataFrame) -> DataFrame:
    """Rows that are data rows, unchanged; the complement of the quarantine."""
    parts = split_fields("value")
    return table.where(~is_header("value") & (F.size(parts) == WIDTH))


def parse_trade_measures(table: DataFrame) -> DataFrame:
    """Price and quantity of each data row as doubles, with a parse status each."""
    rows = data_rows(table, keep=POSITION, fields=("price", "amount"))
    return rows.select(
        *POSITION,
        java_double("price").alias("price"),
        measure_status("price").alias("price_status"),
        java_double("amount").alias("amount"),
        measure_status("amount").alias("amount_status"),
    )


def distinct_positions(table: DataFrame) -> DataFrame:
    """One row per (source_file, byte_offset); copies of a line collapse."""
    return table.dropDuplicates(POSITION)


def duplicate_trade_lines(table: DataFrame) -> DataFrame:
    """Data line texts found at two or more positions, with where and when they landed.

    Hashes of the texts find out which may be repeated; only those are then
    compared as texts.
    """
    rows = data_rows_with_value(table, keep=POSITION + ["landed_at"], fields=())
    rows = rows.withColumn("_hash", F.xxhash64("value"))
    place = F.struct(*POSITION)
    repeated = (
        rows.groupBy("_hash").agg(F.min(place).alias("_a"), F.max(place).alias("_b"))
        .where("_a <> _b").select("_hash")
    )
    rows = rows.join(repeated, "_hash", "left_semi")
    positions = rows.groupBy("value", *POSITION).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")
    )
    per_value = positions.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return per_value.where(F.col("n_positions") >= 2)


def _keyed_versions(table: DataFrame) -> DataFrame:
    names = (*NATURAL_KEY, "price", "amount", "category")
    rows = data_rows(table, keep=POSITION + ["landed_at"], fields=names)
    # Each condition on the key would otherwise split the line again.
    trimmed = evaluate_once(rows, [*POSITION, "landed_at"], **{c: jtrim(c) for c in names})
    return trimmed.where(
        (F.col("country") != "")
        & (F.col("year") != "")
        & (F.col("comm_code") != "")
        & (F.col("flow") != "")
    )


CURRENT_STATE_COLUMNS = NATURAL_KEY + [
    "price",
    "amount",
    "category",
    "source_file",
    "byte_offset",
    "landed_at",
]


def latest_versions(versions: DataFrame) -> DataFrame:
    """The winning version per natural key: latest landed_at, then source_file, then offset.

    ``max(struct(...))`` is partial-aggregated, so a key with many versions
    ships one candidate per task instead of every version.
    """
    ordered = F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("source_file").alias("source_file"),
        F.col("byte_offset").alias("byte_offset"),
        F.col("price").alias("price"),
        F.col("amount").alias("amount"),
        F.col("category").alias("category"),
    )
    best = versions.groupBy(*NATURAL_KEY).agg(F.max(ordered).alias("_w"))
    return best.select(
        *NATURAL_KEY,
        *[F.col(f"_w.{c}").alias(c) for c in ("price", "amount", "category")],
        *[F.col(f"_w.{c}").alias(c) for c in ("source_file", "byte_offset", "landed_at")],
    )


def latest_trade_records(table: DataFrame) -> DataFrame:
    """Current state of each trade record, keyed by country, year, code and flow."""
    return latest_versions(_keyed_versions(table))


def keyed_versions(table: DataFrame) -> DataFrame:
    """Data rows as versions of their natural key, in the current-state layout."""
    return _keyed_versions(table).select(*CURRENT_STATE_COLUMNS)


def trade_record_history(table: DataFrame) -> DataFrame:
    """Every version of each trade record, with the time span in which it was current.

    Of the rows that landed together, the last by file and offset counts. A
    version lasts while price, amount and category stay the same.
    """
    said = ["price", "amount", "category"]
    landed = (
        keyed_versions(table).groupBy(*NATURAL_KEY, "landed_at")
        .agg(F.max(F.struct("source_file", "byte_offset", *said)).alias("_w"))
        .select(*NATURAL_KEY, "landed_at", *(f"_w.{c}" for c in said))
    )
    by_time = Window.partitionBy(*NATURAL_KEY).orderBy("landed_at")
    # Looking back column by column, rows are shuffled without a second copy of their texts.
    before = F.struct(*(F.lag(c).over(by_time).alias(c) for c in said))
    starts = F.when(before.eqNullSafe(F.struct(*said)), 0).otherwise(1)
    first_rows = landed.withColumn("_starts", starts).where("_starts = 1")
    return first_rows.select(
        *NATURAL_KEY,
        F.row_number().over(by_time).cast("int").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
        *said,
    )


def file_quality_report(table: DataFrame) -> DataFrame:
    """Per feed file, counts of lines by outcome.

    Every line is first turned into a few flags. Copies of a position are
    then merged (a shuffle on file and offset, so a large file spreads over
    many tasks), and the per-file counts are partial-aggregated.
    A merging task remembers each of its positions. They take little room on disk
    but much in memory, so tasks are counted by rows and not by bytes.
    """
    parts = split_fields("value")
    header, empty = is_header("value"), F.col("value") == ""
    data = ~header & ~empty & (F.size(parts) == WIDTH)

    def field(name):
        return F.get(parts, FIELD_NAMES.index(name))

    flags = {
        "headers": header,
        "empty": ~header & empty,
        "bad_width": ~header & ~empty & (F.size(parts) != WIDTH),
        "data_rows": data,
        "bad_price": data & (measure_status(field("price")) == "invalid"),
        "bad_amount": data & (measure_status(field("amount")) == "invalid"),
        "blank_category": data & (jtrim(field("category")) == ""),
    }
    tasks = max(table.count() // POSITIONS_PER_TASK + 1, table.sparkSession.sparkContext.defaultParallelism)
    positions = (
        table.select(*POSITION, "landed_at", *(flag.alias(name) for name, flag in flags.items()))
        .repartition(tasks, *POSITION)
        .groupBy(*POSITION)
        .agg(
            F.first("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("copies"),
            *(F.first(name).alias(name) for name in flags),
        )
    )
    return positions.groupBy("source_file").agg(
        F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        *(F.count_if(F.col(name)).alias(name) for name in flags),
    )


def typed_trade_rows(table: DataFrame) -> DataFrame:
    """One typed row per distinct data-row position: trimmed text, parsed numbers."""
    rows = data_rows(table, keep=POSITION + ["landed_at"])
    text = {c: jtrim(c) for c in FIELD_NAMES}
    typed = rows.select(
        *POSITION,
        "landed_at",
        text["country"].alias("country"),
        four_digit_year(text["year"]).alias("year"),
        text["comm_code"].alias("comm_code"),
        text["commodity"].alias("commodity"),
        text["flow"].alias("flow"),
        java_double("price").alias("price"),
        java_double("weight_kg").alias("weight_kg"),
        text["quantity_name"].alias("quantity_name"),
        java_double("amount").alias("amount"),
        text["category"].alias("category"),
    )
    return distinct_positions(typed)


def top_priced_rows_per_year(table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest finite prices of each trimmed year, with their positions.

    Ranking keeps at most ``k`` candidates per year in every task before
    the shuffle (Spark's window group limit), so a year with most of the
    data never sorts in one task. Copies of a line tie exactly on the
    ordering, so a dense rank keeps them together and they collapse after
    the limit.
    """
    rows = data_rows(table, keep=POSITION, fields=("country", "year", "comm_code", "price"))
    priced = evaluate_once(
        rows,
        [
            *POSITION,
            jtrim("year").alias("year"),
            jtrim("country").alias("country"),
            jtrim("comm_code").alias("comm_code"),
        ],
        price=finite_double("price"),
    ).where((F.col("year") != "") & F.col("price").isNotNull())
    order = Window.partitionBy("year").orderBy(
        F.col("price").desc(), F.col("source_file"), F.col("byte_offset")
    )
    candidates = priced.withColumn("_dr", F.dense_rank().over(order)).where(F.col("_dr") <= k)
    unique = candidates.dropDuplicates(["year", *POSITION])
    ranked = unique.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "year", "rank", "price", "country", "comm_code", *POSITION
    )


def _unit_interval_hash(seed: int, *cols: str):
    """A reproducible uniform number in [0, 1) from the given columns and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def stratified_sample_per_year(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct data row with probability ``fraction``, within every year.

    The draw is a hash of the row's position and the seed, so it is the
    same for copies of a line, for any partitioning, and on every rerun.
    Sampling every row independently at the same rate is stratified by
    construction; the strata are the trimmed years.
    """
    rows = data_rows_with_value(table, keep=POSITION, fields=("year",))
    kept = rows.where(_unit_interval_hash(seed, *POSITION) < F.lit(fraction))
    return kept.select(*POSITION, jtrim("year").alias("year"), "value").dropDuplicates(POSITION)


# Reference SQL (DuckDB, over a ``trade_lines`` view). Timestamps are
# returned as UTC wall-clock times.

_ROWS = sql_data_rows("source_file, byte_offset, landed_at")
_NON_EMPTY_KEY = "t_country <> '' AND t_year <> '' AND t_comm_code <> '' AND t_flow <> ''"
_WIDTH_SQL = "CASE WHEN rtrim(value, ';') = '' THEN 0 ELSE len(string_split(rtrim(value, ';'), ';')) END"

SPLIT_TRADE_FIELDS_SQL = f"""WITH {_ROWS}
SELECT source_file, byte_offset, {", ".join(FIELD_NAMES)} FROM d"""

REJECTED_LINE_QUARANTINE_SQL = f"""SELECT source_file, byte_offset, value,
  CASE WHEN starts_with(value, 'Country') THEN 'header' WHEN value = '' THEN 'empty'
       ELSE 'width' END AS reason,
  CAST(CASE WHEN starts_with(value, 'Country') THEN NULL ELSE {_WIDTH_SQL} END AS INT) AS fields
FROM trade_lines
WHERE starts_with(value, 'Country') OR {_WIDTH_SQL} <> 10"""

PARSE_TRADE_MEASURES_SQL = f"""WITH {_ROWS}
SELECT source_file, byte_offset, price_num AS price,
  CASE WHEN t_price = '' THEN 'empty' WHEN price_num IS NOT NULL THEN 'ok'
       ELSE 'invalid' END AS price_status,
  amount_num AS amount,
  CASE WHEN t_amount = '' THEN 'empty' WHEN amount_num IS NOT NULL THEN 'ok'
       ELSE 'invalid' END AS amount_status
FROM d"""

DUPLICATE_TRADE_LINES_SQL = f"""WITH {_ROWS},
p AS (SELECT value, source_file, byte_offset, min(landed_at) AS a, max(landed_at) AS b
      FROM d GROUP BY 1, 2, 3)
SELECT value, count(*) AS n_positions, count(DISTINCT source_file) AS n_files,
  timezone('UTC', min(a)) AS first_landed_at, timezone('UTC', max(b)) AS last_landed_at
FROM p GROUP BY 1 HAVING count(*) >= 2"""

LATEST_TRADE_RECORDS_SQL = f"""WITH {_ROWS}
SELECT t_country AS country, t_year AS year, t_comm_code AS comm_code, t_flow AS flow,
  t_price AS price, t_amount AS amount, t_category AS category, source_file, byte_offset,
  timezone('UTC', landed_at) AS landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY t_country, t_year, t_comm_code, t_flow
        ORDER BY landed_at DESC, source_file DESC, byte_offset DESC) AS rn
      FROM d WHERE {_NON_EMPTY_KEY})
WHERE rn = 1"""

_P5 = sql_jtrim("f[6]")
_P8 = sql_jtrim("f[9]")
FILE_QUALITY_REPORT_SQL = f"""WITH pos AS (
  SELECT source_file, byte_offset, any_value(value) AS value, any_value(landed_at) AS landed_at,
    count(*) AS copies
  FROM trade_lines GROUP BY 1, 2),
c AS (SELECT *, string_split(rtrim(value, ';'), ';') AS f,
        CASE WHEN starts_with(value, 'Country') THEN 'header' WHEN value = '' THEN 'empty'
             WHEN {_WIDTH_SQL} <> 10 THEN 'width' ELSE 'data' END AS outcome
      FROM pos)
SELECT source_file, timezone('UTC', any_value(landed_at)) AS landed_at, count(*) AS lines,
  sum(copies) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE outcome = 'header') AS headers,
  count(*) FILTER (WHERE outcome = 'empty') AS empty,
  count(*) FILTER (WHERE outcome = 'width') AS bad_width,
  count(*) FILTER (WHERE outcome = 'data') AS data_rows,
  count(*) FILTER (WHERE outcome = 'data' AND {_P5} <> ''
                   AND {sql_java_double(_P5)} IS NULL) AS bad_price,
  count(*) FILTER (WHERE outcome = 'data' AND {_P8} <> ''
                   AND {sql_java_double(_P8)} IS NULL) AS bad_amount,
  count(*) FILTER (WHERE outcome = 'data' AND {sql_jtrim("f[10]")} = '') AS blank_category
FROM c GROUP BY 1"""

TOP_PRICED_ROWS_PER_YEAR_SQL = f"""WITH {_ROWS},
u AS (SELECT DISTINCT source_file, byte_offset, t_year AS year, t_country AS country,
        t_comm_code AS comm_code, price_num AS price
      FROM d WHERE t_year <> '' AND isfinite(price_num))
SELECT year, rank, price, country, comm_code, source_file, byte_offset FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year
      ORDER BY price DESC, source_file, byte_offset) AS INT) AS rank FROM u)
WHERE rank <= 10"""

DISTINCT_POSITIONS_SQL = """SELECT DISTINCT source_file, byte_offset, value,
  timezone('UTC', landed_at) AS landed_at FROM trade_lines"""

CURATED_ROWS_SQL = f"""WITH {_ROWS}
SELECT DISTINCT source_file, byte_offset, timezone('UTC', landed_at) AS landed_at,
  t_country AS country,
  CASE WHEN regexp_full_match(t_year, '[0-9]{{4}}') THEN CAST(t_year AS INT) END AS year,
  t_comm_code AS comm_code, t_commodity AS commodity, t_flow AS flow, price_num AS price,
  weight_num AS weight_kg, t_quantity_name AS quantity_name, amount_num AS amount,
  t_category AS category
FROM d"""

TRADE_RECORD_HISTORY_SQL = f"""WITH {_ROWS},
l AS (SELECT t_country AS country, t_year AS year, t_comm_code AS comm_code, t_flow AS flow,
        landed_at, t_price AS price, t_amount AS amount, t_category AS category
      FROM d WHERE {_NON_EMPTY_KEY}
      QUALIFY row_number() OVER (PARTITION BY t_country, t_year, t_comm_code, t_flow, landed_at
                                 ORDER BY source_file DESC, byte_offset DESC) = 1),
s AS (SELECT * FROM l
      WINDOW w AS (PARTITION BY country, year, comm_code, flow ORDER BY landed_at)
      QUALIFY lag({{'p': price, 'a': amount, 'c': category}}) OVER w
              IS DISTINCT FROM {{'p': price, 'a': amount, 'c': category}})
SELECT country, year, comm_code, flow, CAST(row_number() OVER w AS INT) AS version,
  timezone('UTC', landed_at) AS valid_from, timezone('UTC', lead(landed_at) OVER w) AS valid_to,
  price, amount, category
FROM s WINDOW w AS (PARTITION BY country, year, comm_code, flow ORDER BY landed_at)"""
