"""Answer stored report requests against the trade lines.

A request names a country, a year and a flow, each possibly NULL for
"every". Rather than testing every line against every request, the lines
are aggregated once per (country, year, flow), that aggregate is rolled up
over all subsets of the three keys, and each request looks up its subset
with an equi-join. Both aggregates are bounded by the number of distinct
keys, not by the number of lines, and the request table joins them
without touching raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, finite_double, java_double
from tradelens.functions.text import fold_case, jtrim
from tradelens.operators.records import NATURAL_KEY, keyed_versions
from tradelens.operators.spans import place_nodes, span_nodes
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.fields import data_rows, sql_data_rows, sql_jtrim

KEYS = ["country", "year", "flow"]


def _request_keys(requests: DataFrame, fold_country: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    country = jtrim("country")
    if fold_country:
        country = fold_case(country)
    level = (
        F.when(F.col("country").isNull(), 4).otherwise(0)
        + F.when(F.col("year").isNull(), 2).otherwise(0)
        + F.when(F.col("flow").isNull(), 1).otherwise(0)
    )
    return requests.select(
        "request_id",
        country.alias("r_country"),
        jtrim("year").alias("r_year"),
        jtrim("flow").alias("r_flow"),
        level.cast("int").alias("r_level"),
        *keep,
    )


def _same_subset(cube: DataFrame, keys: DataFrame) -> Column:
    return (
        (cube["level"] == keys["r_level"])
        & cube["country"].eqNullSafe(keys["r_country"])
        & cube["year"].eqNullSafe(keys["r_year"])
        & cube["flow"].eqNullSafe(keys["r_flow"])
    )


def _match(cube: DataFrame, keys: DataFrame) -> DataFrame:
    return keys.join(cube, _same_subset(cube, keys), "left")


def _line_keys(lines: DataFrame, fold_country: bool, with_price: bool) -> DataFrame:
    fields = ("country", "year", "flow") + (("price",) if with_price else ())
    rows = data_rows(lines, fields=fields)
    country = jtrim("country")
    if fold_country:
        country = fold_case(country)
    cols = [country.alias("country"), jtrim("year").alias("year"), jtrim("flow").alias("flow")]
    if with_price:
        return evaluate_once(rows, cols, price=java_double("price"))
    return rows.select(*cols)


def request_transaction_counts(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Matching data-row count for every request, 0 when nothing matches."""
    finest = (
        _line_keys(lines, fold_country=False, with_price=False)
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cube = finest.cube(*KEYS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("_n").alias("n")
    )
    matched = _match(cube, _request_keys(requests, fold_country=False))
    return matched.select("request_id", F.coalesce(F.col("n"), F.lit(0)).alias("transactions"))


def request_price_ranges(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Highest and lowest non-NaN matching price per request; countries match ignoring case."""
    priced = _line_keys(lines, fold_country=True, with_price=True).where(
        F.col("price").isNotNull()
    )
    p = F.when(~F.isnan("price"), F.col("price"))
    finest = priced.groupBy(*KEYS).agg(
        F.min(p).alias("_lo"), F.max(p).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    cube = finest.cube(*KEYS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.min("_lo").alias("min_price"),
        F.max("_hi").alias("max_price"),
        F.sum("_n").alias("n"),
    )
    matched = _match(cube, _request_keys(requests, fold_country=True))
    return matched.select(
        "request_id",
        "min_price",
        "max_price",
        F.coalesce(F.col("n"), F.lit(0)).alias("n_prices"),
    )


def request_average_prices(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean matching price per request and trimmed year.

    Years are always kept as a grouping column; a request with a year joins
    on it, a request without one takes every year of its subset.
    """
    priced = _line_keys(lines, fold_country=False, with_price=True).where(
        F.col("price").isNotNull()
    )
    finest = priced.groupBy(*KEYS).agg(F.sum("price").alias("_s"), F.count(F.lit(1)).alias("_c"))
    sets = finest.groupingSets(
        [["country", "year", "flow"], ["country", "year"], ["year", "flow"], ["year"]], *KEYS
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("_s").alias("_sum"),
        F.sum("_c").alias("_n"),
    )
    keys = _request_keys(requests, fold_country=False)
    # Drop the year bit: it is never rolled up here.
    level = F.col("r_level").bitwiseAND(F.lit(5))
    keys = keys.withColumn("r_level", level)
    base = (
        (sets["level"] == keys["r_level"])
        & sets["country"].eqNullSafe(keys["r_country"])
        & sets["flow"].eqNullSafe(keys["r_flow"])
    )
    with_year = keys.where(F.col("r_year").isNotNull()).join(
        sets, base & (sets["year"] == keys["r_year"])
    )
    any_year = keys.where(F.col("r_year").isNull()).join(sets, base)
    both = with_year.unionByName(any_year)
    return both.select(
        "request_id", F.col("year"), (F.col("_sum") / F.col("_n")).alias("avg_price")
    )


def _request_places(landings: DataFrame, asked: DataFrame) -> DataFrame:
    """How many distinct request times come before each landing or request time: (_time, _place)."""
    times = landings.select(F.col("landed_at").alias("_time"), F.lit(0).alias("_asked")).union(
        asked.select("requested_at", F.lit(1))
    )
    ordered = cut_lineage(
        times.where("_time IS NOT NULL").groupBy("_time").agg(F.max("_asked").alias("_asked"))
        .orderBy("_time").withColumn("_part", F.spark_partition_id())
    )

    def before(rows: Window):
        return F.coalesce(F.sum("_asked").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per partition, so the window over all of them stays small.
    parts = ordered.groupBy("_part").agg(F.sum("_asked").alias("_asked"))
    starts = parts.select("_part", before(Window.orderBy("_part")).alias("_start"))
    return cut_lineage(
        ordered.withColumn("_place", before(Window.partitionBy("_part").orderBy("_time")))
        .join(F.broadcast(starts), "_part")
        .select("_time", (F.col("_start") + F.col("_place")).alias("_place"))
    )


def request_totals_as_known(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Records and trade value per request, as known when it was made and as known now.

    A record is a country, year, commodity code and flow; what is known of it
    at a time is its row that landed last until then. The distinct request times are
    places on a time line, and each row is in force from the first one at or after its
    landing up to that of the record's next row. Values are added up per node of the
    time line, and a request takes the sums of the nodes that hold its time (see
    ``spans``). Rows are shuffled once, by record; after that only sums for
    what requests ask for are.
    """
    versions = keyed_versions(table).select(
        *NATURAL_KEY, "landed_at", "source_file", "byte_offset",
        F.coalesce(finite_double("price"), F.lit(0.0)).alias("price"),
    )
    landed = versions.repartition(*NATURAL_KEY).groupBy(*NATURAL_KEY, "landed_at").agg(
        F.max(F.struct("source_file", "byte_offset", "price")).alias("_w")
    )
    by_time = Window.partitionBy(*NATURAL_KEY).orderBy("landed_at")
    known = landed.select(
        *KEYS, "landed_at", F.lead("landed_at").over(by_time).alias("_until"), F.col("_w.price").alias("_v")
    )
    asked = requests.select("requested_at").distinct()
    places = _request_places(table.select("landed_at").distinct(), asked)
    levels = asked.count().bit_length()
    now = (1 << levels) - 1  # after every request; only rows without a successor last until then

    def place_of(df: DataFrame, time: str, name: str) -> DataFrame:
        return df.join(places.select(F.col("_time").alias(time), F.col("_place").alias(name)), time, "left")

    placed = place_of(place_of(known, "landed_at", "_first"), "_until", "_next").select(
        *KEYS, "_v",
        # A row without a landing time comes before all times, but isn't known at any.
        F.when(F.col("landed_at").isNull(), F.when(F.col("_until").isNull(), now)).otherwise(F.col("_first")).alias("_first"),
        F.when(F.col("_until").isNull(), now + 1).otherwise(F.col("_next")).alias("_end"),
    ).where("_first < _end")
    subsets = F.array(*(
        F.struct(
            F.lit(level).alias("level"),
            *(F.when(F.lit(not level >> (2 - i) & 1), F.col(k)).alias(k) for i, k in enumerate(KEYS)),
        )
        for level in range(8)
    ))
    summed = placed.select("_v", "_first", "_end", F.inline(subsets))
    wanted = _request_keys(requests, fold_country=False).drop("request_id").distinct()
    totals = (
        summed.join(wanted, _same_subset(summed, wanted), "left_semi")
        .select("level", *KEYS, "_v", F.explode(span_nodes("_first", "_end", levels)).alias("_node"))
        .groupBy("level", *KEYS, "_node").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_v"))
    )
    numbered = place_of(requests, "requested_at", "_then").withColumn("_now", F.lit(now).cast("bigint"))
    keys = _request_keys(numbered, fold_country=False, keep=("_then", "_now"))
    nodes = F.array_union(
        F.transform(place_nodes("_then", levels), lambda node: F.struct(F.lit(True).alias("then"), node.alias("node"))),
        F.transform(place_nodes("_now", levels), lambda node: F.struct(F.lit(False).alias("then"), node.alias("node"))),
    )
    keys = keys.select("request_id", "r_country", "r_year", "r_flow", "r_level", F.inline(nodes))
    matched = keys.join(
        totals,
        (totals["_node"] == keys["node"]) & _same_subset(totals, keys),
        "left",
    )

    def total(of: str, when: str):
        return F.coalesce(F.sum(F.when(F.expr(when), F.col(of))), F.lit(0))

    return matched.groupBy("request_id").agg(
        total("_n", "then").alias("records_then"),
        total("_v", "then").alias("value_then"),
        total("_n", "NOT then").alias("records_now"),
        total("_v", "NOT then").alias("value_now"),
    )


# Reference SQL (DuckDB, over ``trade_lines`` and ``report_requests``
# views): every request is tested against every data row.

_ROWS = sql_data_rows("source_file, byte_offset, landed_at")
_REQ_MATCH = (
    f"(r.year IS NULL OR d.t_year = {sql_jtrim('r.year')}) "
    f"AND (r.flow IS NULL OR d.t_flow = {sql_jtrim('r.flow')})"
)

REQUEST_TRANSACTION_COUNTS_SQL = f"""WITH {_ROWS}
SELECT r.request_id, count(d.value) AS transactions
FROM report_requests r LEFT JOIN d
  ON (r.country IS NULL OR d.t_country = {sql_jtrim('r.country')}) AND {_REQ_MATCH}
GROUP BY r.request_id"""

REQUEST_PRICE_RANGES_SQL = f"""WITH {_ROWS},
p AS (SELECT * FROM d WHERE price_num IS NOT NULL)
SELECT r.request_id,
  min(d.price_num) FILTER (WHERE NOT isnan(d.price_num)) AS min_price,
  max(d.price_num) FILTER (WHERE NOT isnan(d.price_num)) AS max_price,
  count(d.price_num) AS n_prices
FROM report_requests r LEFT JOIN p AS d
  ON (r.country IS NULL
      OR lower(upper(d.t_country)) = lower(upper({sql_jtrim('r.country')})))
  AND {_REQ_MATCH}
GROUP BY r.request_id"""

REQUEST_AVERAGE_PRICES_SQL = f"""WITH {_ROWS}
SELECT r.request_id, d.t_year AS year, avg(d.price_num) AS avg_price
FROM report_requests r JOIN d
  ON (r.country IS NULL OR d.t_country = {sql_jtrim('r.country')}) AND {_REQ_MATCH}
WHERE d.price_num IS NOT NULL
GROUP BY 1, 2"""

REQUEST_TOTALS_AS_KNOWN_SQL = f"""WITH {_ROWS},
k AS (SELECT t_country, t_year, t_flow, landed_at,
        CASE WHEN isfinite(price_num) THEN price_num ELSE 0 END AS price,
        lead(landed_at) OVER (PARTITION BY t_country, t_year, t_comm_code, t_flow
                              ORDER BY landed_at NULLS FIRST) AS until
      FROM (SELECT * FROM d
            WHERE t_country <> '' AND t_year <> '' AND t_comm_code <> '' AND t_flow <> ''
            QUALIFY row_number() OVER (
              PARTITION BY t_country, t_year, t_comm_code, t_flow, landed_at
              ORDER BY source_file DESC, byte_offset DESC) = 1)),
m AS (SELECT r.request_id, d.price, d.until IS NULL AND d.price IS NOT NULL AS now,
        d.landed_at <= r.requested_at AND (d.until IS NULL OR d.until > r.requested_at) AS known
      FROM report_requests r LEFT JOIN k AS d
        ON (r.country IS NULL OR d.t_country = {sql_jtrim('r.country')}) AND {_REQ_MATCH})
SELECT request_id, count(*) FILTER (known) AS records_then,
  coalesce(sum(price) FILTER (known), 0) AS value_then,
  count(*) FILTER (now) AS records_now, coalesce(sum(price) FILTER (now), 0) AS value_now
FROM m GROUP BY request_id"""
