"""Models: held-out accuracy, planted anomalies, imputation and trend forecasts.

Feed lines built here are invented for the tests.
"""

from __future__ import annotations

import os

from tests.conftest import data_dir, lines, trade_table
from tradelens.operators import models
from tradelens.plans import queries as catalog

import datetime as dt


def test_classifier_accuracy_on_held_out_rows(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    predictions, accuracy = models.category_from_code_classifier(catalog.trade_lines(spark, tables))
    acc = accuracy.collect()[0]
    assert acc.held_out_rows > 1000 and acc.accuracy >= 0.9
    rows = predictions.collect()
    assert rows and all(r.predicted_category for r in rows)


def test_classifier_backs_off_to_chapter_and_words(spark):
    t = dt.datetime(2024, 1, 1)
    values = [
        "A;2016;010101;frozen fish fillets;Export;1;1;kg;1;01_fish",
        "A;2016;010102;fresh fish;Export;1;1;kg;1;01_fish",
        "A;2016;020202;raw wool;Export;1;1;kg;1;02_wool",
        "A;2016;010199;mystery;Export;1;1;kg;1; ",  # new code, known chapter
        "A;2016;990000;wool yarn;Export;1;1;kg;1; ",  # unknown chapter, known word
    ]
    rows = [("f", 10 * i + 1, v, t) for i, v in enumerate(values)]
    predictions, _ = models.category_from_code_classifier(trade_table(spark, rows))
    got = {r.comm_code: r.predicted_category for r in predictions.collect()}
    assert got == {"010199": "01_fish", "990000": "02_wool"}


def test_planted_price_anomaly_scores_highest(spark):
    values = [f"C{i % 3};2016;0101;x;Export;{100 + i};1;kg;10;c" for i in range(40)]
    values.append("C9;2016;0101;x;Export;900000;1;kg;10;c")
    scores = models.price_anomaly_scores(
        trade_table(spark, [("f", i, v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)])
    )
    top = scores.orderBy(scores.score.desc()).first()
    assert top.country == "C9" and top.score > 10


def scores_of(spark, values):
    table = trade_table(spark, [("f", i, v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)])
    return {r.byte_offset: r.score for r in models.price_anomaly_scores(table).collect()}


def test_ordinary_lines_of_small_groups_score_low(spark):
    # Forty pairs of lines, each pair alone in its year, and one planted price.
    values = [
        f"C{k % 5};{1980 + k // 2};0101;x;Export;{100 + 7 * (k % 11)};1;kg;10;c" for k in range(80)
    ]
    values.append("C1;1999;0101;x;Export;90000;1;kg;10;c")
    scores = scores_of(spark, values)
    assert max(abs(scores[k]) for k in range(80)) < 3.5 < scores[80]


def test_a_price_usual_for_its_country_scores_lower(spark):
    # One country always pays four times what the others pay.
    values = [f"A{k % 9};2016;0101;x;Export;{100 + k};1;kg;10;c" for k in range(90)]
    values += [f"Dear;2016;0101;x;Export;{400 + k};1;kg;10;c" for k in range(30)]
    values.append("A1;2016;0101;x;Export;410;1;kg;10;c")
    scores = scores_of(spark, values)
    assert scores[100] < scores[120] / 2


def test_imputation_recovers_known_ratio(spark):
    t = dt.datetime(2024, 1, 1)
    values = [f"A;2016;0101;x;Export;{50 * w};{w};kg;{2 * w};c" for w in range(1, 30)]
    values.append("A;2016;0101;x;Export;500;40;kg;;c")
    values.append("A;2016;0101;x;Export;500;;kg;;c")
    rows = [("f", i, v, t) for i, v in enumerate(values)]
    got = {r.byte_offset: r for r in models.missing_amount_imputation(trade_table(spark, rows)).collect()}
    assert got[29].predicted_amount == 80.0 and got[29].method == "weight_by_code"
    assert abs(got[30].predicted_amount - 20.0) < 1e-9 and got[30].method == "price_by_code"


def test_forecast_follows_the_trend_and_is_never_negative(spark):
    values = [f"A;{y};0101;x;Export;{1000 * 1.1 ** (y - 2000)};1;kg;1;c" for y in range(2000, 2010)]
    values += ["B;2005;0101;x;Export;7;1;kg;1;c", "B;2005;0101;x;Import;9;1;kg;1;c"]
    values += [f"C;{y};0101;x;Export;{10.0 ** (2004 - y)};1;kg;1;c" for y in range(2000, 2008)]
    values += ["D;2005;0101;x;Export;-7;1;kg;1;c"]
    got = {r.country: r for r in models.export_value_forecast(lines(spark, values)).collect()}
    last = 1000 * 1.1**9
    assert got["A"].forecast_year == 2010 and 0.85 * last < got["A"].forecast_value < 1.2 * last
    assert abs(got["B"].forecast_value - 7.0) < 1e-9
    assert got["C"].forecast_value > 0
    assert got["D"].forecast_value == 0


def test_forecast_of_a_held_out_last_year_beats_repeating_the_year_before(spark):
    from pyspark.sql import functions as F

    tables = os.path.join(data_dir(), "sf0.1")
    yearly = models.yearly_exports(catalog.trade_lines(spark, tables).select("value")).cache()
    last = yearly.groupBy("country").agg(F.max("year").alias("last"))
    known = yearly.join(last, "country").where("year < last").drop("last")
    truth = yearly.select("country", F.col("year").alias("forecast_year"), F.col("value").alias("truth"))
    found = models.forecast_next_year(known).join(truth, ["country", "forecast_year"]).where("truth > 0 and last_value > 0 and n_years >= 5")

    def error(column):
        return F.percentile(F.abs(F.log(column) - F.log("truth")), 0.5)

    ours, naive, rows = found.select(error("forecast_value"), error("last_value"), F.count("*")).first()
    assert rows > 50
    assert ours < naive


def test_clusters_cover_every_country(spark):
    values = []
    for c, cats in (("A", ["x"] * 9 + ["y"]), ("B", ["x"] * 8 + ["y"] * 2), ("C", ["z"] * 10)):
        values += [f"{c};2016;0101;x;Export;1;1;kg;1;{k}" for k in cats]
    got = {r.country: r.cluster for r in models.country_trade_profile_clusters(
        lines(spark, values), k=2).collect()}
    assert set(got) == {"A", "B", "C"}
    assert got["A"] == got["B"] != got["C"]


def test_classifier_falls_back_to_overall_label_and_imputes_without_measures(spark):
    t = dt.datetime(2024, 1, 1)
    values = [
        "A;2016;010101;fish;Export;1;1;kg;4;01_fish",
        "A;2016;010102;fish;Export;1;1;kg;6;01_fish",
        "A;2016;770000;zzz;Export;;;kg;;   ",  # unseen code, chapter and words; no measures
    ]
    rows = [("f", 10 * i + 1, v, t) for i, v in enumerate(values)]
    predictions, _ = models.category_from_code_classifier(trade_table(spark, rows))
    assert [r.predicted_category for r in predictions.collect()] == ["01_fish"]
    imputed = models.missing_amount_imputation(trade_table(spark, rows)).collect()
    assert [(r.predicted_amount, r.method) for r in imputed] == [(4.0, "median_by_unit")]


def test_no_countries_give_no_clusters(spark):
    empty = spark.createDataFrame([], "value string")
    found = models.country_trade_profile_clusters(empty)
    assert found.columns == ["country", "cluster", "lines", "top_category"]
    assert found.count() == 0
