"""Learned and fitted models over trade lines, trained and applied on Spark.

Each model is fitted with distributed aggregates (or Spark ML) and applied
with joins, so training and scoring scale with the cluster:

* a category classifier that learns which category each commodity code
  (or, failing that, its two-digit chapter and its description words) is
  filed under;
* k-means clusters of countries by the category mix of their trade;
* robust price anomaly scores per line;
* imputation of blank quantities from price or weight;
* next-year export forecasts from each country's yearly trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import evaluate_once, finite_double, four_digit_year
from tradelens.functions.text import jtrim
from tradelens.operators.records import POSITION, distinct_positions
from tradelens.plans.lineage import cut_lineage
from tradelens.sources.fields import data_rows


def _labelled_rows(table: DataFrame) -> DataFrame:
    rows = data_rows(table, keep=POSITION, fields=("comm_code", "commodity", "category"))
    labelled = rows.select(
        *POSITION,
        jtrim("comm_code").alias("comm_code"),
        F.lower(jtrim("commodity")).alias("commodity"),
        jtrim("category").alias("category"),
    ).where(F.col("comm_code") != "")
    return distinct_positions(labelled)


def _majority(df: DataFrame, key: str, label: str = "category") -> DataFrame:
    """The most frequent label per key (ties to the smallest label), with its support."""
    counted = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(label))).alias("_b")
    )
    return best.select(
        key,
        F.col(f"_b.{label}").alias(f"{key}_{label}"),
        (-F.col("_b._neg")).alias(f"{key}_support"),
    )


def _chapter():
    """The code's first two characters when both are ASCII digits (at most 100 values)."""
    return F.when(F.col("comm_code").rlike("^[0-9]{2}"), F.substring("comm_code", 1, 2))


def fit_category_classifier(train: DataFrame) -> dict[str, DataFrame]:
    """Lookup tables learned from labelled rows: by code, by chapter, by description word."""
    by_code = _majority(train, "comm_code")
    chapters = train.withColumn("chapter", _chapter())
    by_chapter = _majority(chapters, "chapter")
    words = train.select(
        F.explode(F.array_distinct(F.split("commodity", r"[^\p{L}\p{N}]+"))).alias("word"),
        "category",
    ).where(F.col("word") != "")
    by_word = _majority(words, "word")
    overall = _majority(train.withColumn("_all", F.lit(1)), "_all")
    return {"code": by_code, "chapter": by_chapter, "word": by_word, "overall": overall}


def apply_category_classifier(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Predicted category per row: by code, else chapter, else most telling word,
    else the most frequent label overall, so every prediction is a known label."""
    words = rows.select(
        *POSITION,
        F.explode(F.array_distinct(F.split("commodity", r"[^\p{L}\p{N}]+"))).alias("word"),
    ).join(model["word"], "word")
    # The word seen most often in training speaks for the row.
    by_word = words.groupBy(*POSITION).agg(
        F.max(F.struct(F.col("word_support"), F.col("word_category"))).alias("_w")
    )
    with_chapter = rows.withColumn("chapter", _chapter())
    # Size bounds: a two-digit chapter has at most 100 values and the
    # overall majority is one row, so both are broadcast; a join on the
    # constant key must never shuffle every row to one task.
    joined = (
        with_chapter.join(model["code"], "comm_code", "left")
        .join(F.broadcast(model["chapter"]), "chapter", "left")
        .join(by_word, POSITION, "left")
        .withColumn("_all", F.lit(1))
        .join(F.broadcast(model["overall"]), "_all", "left")
    )
    predicted = F.coalesce(
        F.col("comm_code_category"),
        F.col("chapter_category"),
        F.col("_w.word_category"),
        F.col("_all_category"),
    )
    return joined.select(*POSITION, "comm_code", predicted.alias("predicted_category"))



def _held_out(df: DataFrame) -> DataFrame:
    return df.where(F.col("byte_offset") % 10 == 0)


def category_from_code_classifier(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill in blank categories; also returns the accuracy on held-out labelled rows.

    Labelled rows whose byte offset is a multiple of ten are held out from
    training and scored.
    """
    # Read by three model tables, the held-out check and the predictions.
    rows = cut_lineage(_labelled_rows(table))
    labelled = rows.where(F.col("category") != "")
    train = labelled.where(F.col("byte_offset") % 10 != 0)
    model = fit_category_classifier(train)
    held = apply_category_classifier(model, _held_out(labelled)).join(
        labelled.select(*POSITION, "category"), POSITION
    )
    accuracy = held.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(F.when(F.col("predicted_category") == F.col("category"), 1.0).otherwise(0.0)).alias(
            "accuracy"
        ),
    )
    blank = rows.where(F.col("category") == "")
    return apply_category_classifier(model, blank), accuracy


def country_category_shares(lines: DataFrame) -> DataFrame:
    rows = data_rows(lines, fields=("country", "category"))
    keyed = rows.select(jtrim("country").alias("country"), jtrim("category").alias("category")).where(
        (F.col("country") != "") & (F.col("category") != "")
    )
    counted = keyed.groupBy("country", "category").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("country"))
    return counted.withColumn("share", F.col("n") / total).withColumn("lines", total)


def country_trade_profile_clusters(lines: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means clusters of countries by their category shares (Spark ML).

    Returns country, cluster, lines (the country's data rows with a
    category) and top_category.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # One pass over the lines; the small share table feeds the category
    # index, the features and every k-means round.
    shares = cut_lineage(country_category_shares(lines))
    # One row per distinct category: the ordering window sees the vocabulary only.
    index = shares.select("category").distinct().withColumn(
        "idx", F.dense_rank().over(Window.orderBy("category")) - 1
    )
    width = index.count()
    indexed = shares.join(index, "category")
    per_country = indexed.groupBy("country").agg(
        F.first("lines").alias("lines"),
        F.map_from_entries(F.collect_list(F.struct("idx", "share"))).alias("_cells"),
        F.max(F.struct("n", F.col("category"))).alias("_top"),
    )

    # A country's share of every category, in the order of the index.
    shares_of_all = F.transform(
        F.sequence(F.lit(0), F.lit(max(width, 1) - 1)),
        lambda idx: F.coalesce(F.element_at("_cells", idx), F.lit(0.0)),
    )
    features = cut_lineage(per_country.withColumn("features", array_to_vector(shares_of_all)))
    if not width:  # nothing to cluster
        return shares.select("country", F.lit(0).alias("cluster"), "lines", F.col("category").alias("top_category"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select(
        "country", F.col("cluster").cast("int"), "lines", F.col("_top.category").alias("top_category")
    )


# Lines that a wider group counts for when a narrower one is compared with it.
PRIOR_LINES = 10


def _blend(own: Column, lines: Column, wider: Column) -> Column:
    """A group's own figure, drawn towards the wider group's if it has few lines."""
    return (F.coalesce(own * lines, F.lit(0.0)) + PRIOR_LINES * wider) / (
        F.coalesce(lines, F.lit(0)) + PRIOR_LINES
    )


def price_anomaly_scores(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How far each line's unit value is from what its like usually cost.

    Unit value is price per unit of quantity (price alone when the quantity
    is missing or zero), compared as a logarithm. What is usual is the median
    of the line's commodity, year and flow, moved by how much its country
    usually pays above or below others for the commodity. The distance is
    counted in standard deviations, estimated from quartiles; above about 3.5
    a price is unusual. Centres and spreads of groups with few lines are drawn
    towards those of the commodity, and the commodity's towards those of all
    lines, so a pair of lines can't make each other look extreme.
    """
    rows = data_rows(
        table, keep=POSITION,
        fields=("country", "year", "comm_code", "flow", "price", "amount"),
    )
    typed = evaluate_once(
        rows,
        [
            *POSITION,
            jtrim("country").alias("country"),
            jtrim("year").alias("year"),
            jtrim("comm_code").alias("comm_code"),
            jtrim("flow").alias("flow"),
        ],
        price=finite_double("price"),
        amount=finite_double("amount"),
    ).where((F.col("price") > 0) & (F.col("comm_code") != ""))
    priced = F.when(F.col("amount") > 0, F.col("price") / F.col("amount")).otherwise(F.col("price"))
    # Read by four aggregates and the final join: parsed once, written once.
    scored = cut_lineage(
        typed.withColumn("unit_value", priced).withColumn("_x", F.log(F.col("unit_value")))
    )

    def quartiles(keys: list[str], name: str) -> DataFrame:
        found = scored.groupBy(*keys).agg(
            F.percentile_approx("_x", [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.count(F.lit(1)).alias(f"{name}_n"),
        )
        # Of a normal distribution, the quartiles are 1.349 deviations apart.
        return found.select(
            *keys, f"{name}_n", F.col("_q")[1].alias(f"{name}_mid"),
            ((F.col("_q")[2] - F.col("_q")[0]) / 1.349).alias(f"{name}_dev"),
        )

    overall = quartiles([], "all").first()
    everything = F.lit(overall["all_dev"] or 1.0)
    commodity = quartiles(["comm_code"], "code").withColumn(
        "code_dev", _blend(F.col("code_dev"), F.col("code_n"), everything)
    )
    group = ["comm_code", "year", "flow"]
    usual = quartiles(group, "own").join(commodity, "comm_code").select(
        *group,
        F.col("own_n").alias("group_rows"),
        _blend(F.col("own_mid"), F.col("own_n"), F.col("code_mid")).alias("_mid"),
        _blend(F.col("own_dev"), F.col("own_n"), F.col("code_dev")).alias("_dev"),
    )
    shift = quartiles(["comm_code", "country"], "place").join(commodity, "comm_code").select(
        "comm_code", "country",
        _blend(F.col("place_mid") - F.col("code_mid"), F.col("place_n"), F.lit(0.0)).alias("_shift"),
    )
    # A commodity at one fixed price still has prices a few percent apart.
    scale = F.greatest(F.col("_dev"), F.lit(0.05))
    return scored.join(usual, group).join(shift, ["comm_code", "country"]).select(
        *POSITION,
        "country",
        "comm_code",
        "year",
        "flow",
        "price",
        "amount",
        "unit_value",
        "group_rows",
        ((F.col("_x") - F.col("_mid") - F.col("_shift")) / scale).alias("score"),
        (F.col("_shift") / scale).alias("country_shift"),
    )


def missing_amount_imputation(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Predicted quantity for each line whose quantity is blank.

    Ratios learned from lines with a known quantity, per commodity code and
    unit: the median of quantity per kilogram when the line has a weight,
    else the median of quantity per dollar of price. Falls back to the
    same ratios per unit over all codes, and for lines with neither price
    nor weight to the unit's median quantity. ``method`` tells which was
    used; NULL only when the unit never has a known quantity.
    """
    rows = data_rows(
        table, keep=POSITION,
        fields=("comm_code", "price", "weight_kg", "quantity_name", "amount"),
    )
    typed = evaluate_once(
        rows,
        [
            *POSITION,
            jtrim("comm_code").alias("comm_code"),
            jtrim("quantity_name").alias("unit"),
            (jtrim("amount") == "").alias("blank"),
        ],
        price=finite_double("price"),
        weight=finite_double("weight_kg"),
        amount=finite_double("amount"),
    )
    # Read by two ratio aggregates and the scoring pass: parsed once.
    typed = cut_lineage(distinct_positions(typed))
    known = typed.where(F.col("amount") > 0)
    per_kg = F.when(F.col("weight") > 0, F.col("amount") / F.col("weight"))
    per_usd = F.when(F.col("price") > 0, F.col("amount") / F.col("price"))

    def ratios(keys):
        return known.groupBy(*keys).agg(
            F.percentile_approx(per_kg, 0.5, accuracy).alias("_kg"),
            F.percentile_approx(per_usd, 0.5, accuracy).alias("_usd"),
        )

    fine = ratios(["comm_code", "unit"])
    coarse = ratios(["unit"]).withColumnRenamed("_kg", "_kg_u").withColumnRenamed("_usd", "_usd_u")
    typical = known.groupBy("unit").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("_typical_u")
    )
    blank = (
        typed.where(F.col("blank"))
        .join(fine, ["comm_code", "unit"], "left")
        .join(coarse, "unit", "left")
        .join(typical, "unit", "left")
    )
    has_w = F.col("weight") > 0
    has_p = F.col("price") > 0
    options = [
        (has_w & F.col("_kg").isNotNull(), F.col("weight") * F.col("_kg"), "weight_by_code"),
        (has_p & F.col("_usd").isNotNull(), F.col("price") * F.col("_usd"), "price_by_code"),
        (has_w & F.col("_kg_u").isNotNull(), F.col("weight") * F.col("_kg_u"), "weight_by_unit"),
        (has_p & F.col("_usd_u").isNotNull(), F.col("price") * F.col("_usd_u"), "price_by_unit"),
        (F.col("_typical_u").isNotNull(), F.col("_typical_u"), "median_by_unit"),
    ]
    value = F.lit(None).cast("double")
    method = F.lit(None).cast("string")
    for cond, v, name in reversed(options):
        value = F.when(cond, v).otherwise(value)
        method = F.when(cond, F.lit(name)).otherwise(method)
    return blank.select(
        *POSITION, "comm_code", "unit", "price", "weight",
        value.alias("predicted_amount"), method.alias("method"),
    )


# How much of a country's trend is expected to last into the next year. Yearly
# values scatter, and a trend fitted to few of them overshoots.
TREND_KEPT = 0.5


def yearly_exports(lines: DataFrame) -> DataFrame:
    """Export value per country and four-digit year."""
    rows = data_rows(lines, fields=("country", "year", "flow", "price"))
    counted = evaluate_once(
        rows,
        [jtrim("country").alias("country"), jtrim("flow").alias("flow")],
        year=four_digit_year(jtrim("year")),
        price=finite_double("price"),
    ).where(
        (F.col("flow") == "Export") & (F.col("country") != "") & F.col("year").isNotNull()
        & F.col("price").isNotNull()
    )
    return counted.groupBy("country", "year").agg(F.sum("price").alias("value"))


def forecast_next_year(yearly: DataFrame) -> DataFrame:
    """Each country's value in the year after its last, from (country, year, value).

    The level is the geometric mean of its values, weighted towards recent
    years, and moves by part of the yearly growth rate fitted to their
    logarithms. Forecasts are therefore never negative. Years without a
    positive value don't count; a country with none of them is expected to
    export nothing.
    """
    last = yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max("year").alias("last_year"),
        F.max_by("value", "year").alias("last_value"),
    )
    logs = yearly.join(last.select("country", "last_year"), "country").where("value > 0")
    age = F.col("last_year") - F.col("year")
    weight = F.pow(F.lit(0.7), age)
    fit = logs.groupBy("country").agg(
        (F.sum(weight * F.log("value")) / F.sum(weight)).alias("_level"),
        (F.sum(weight * age) / F.sum(weight)).alias("_age"),
        F.coalesce(F.regr_slope(F.log("value"), F.col("year")), F.lit(0.0)).alias("growth"),
    )
    ahead = (F.col("_age") + 1) * F.col("growth") * TREND_KEPT
    return last.join(fit, "country", "left").select(
        "country",
        "n_years",
        "last_year",
        "last_value",
        (F.col("last_year") + 1).alias("forecast_year"),
        F.coalesce(F.exp(F.col("_level") + ahead), F.lit(0.0)).alias("forecast_value"),
        "growth",
    )


def export_value_forecast(lines: DataFrame) -> DataFrame:
    """Next-year export value of every country."""
    # Several aggregates read the yearly values; the lines are parsed once.
    return forecast_next_year(cut_lineage(yearly_exports(lines)))
