"""Whole model job: training set -> split -> country lookup and income tree -> CSVs and metrics.

Each model gets its own seeded 80/20 split on its own target.  Predictions
are staged once as Parquet; the CSV exports and the accuracy metrics are
both read from that staging, so no model is scored twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import parse_ascii_int
from trafficlens.operators import models
from trafficlens.sources.sinks import read_csv, write_csv

COUNTRY_CSV_COLUMNS = ["client_ip", "actual_country", "predicted_country"]
INCOME_CSV_COLUMNS = ["client_ip", "country", "gender", "age", "is_banned", "time_of_day", "requested_file",
                      "actual_income", "predicted_income"]


@dataclass
class ModelRun:
    country_predictions: DataFrame
    income_predictions: DataFrame
    accuracy: DataFrame  # (model, accuracy, rows, correct, test_rows)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def four_decimals(correct: Column, total: Column) -> Column:
    """correct/total as text with exactly four decimals, rounded half to even, in
    exact integer arithmetic (0.03125 gives 0.0312)."""
    scaled = correct * 10000
    q = F.floor(scaled / total).cast("long")
    r = scaled - q * total
    up = (r * 2 > total) | ((r * 2 == total) & (q % 2 == 1))
    q = q + F.when(up, 1).otherwise(0)
    return F.format_string("%d.%04d", (q / 10000).cast("long"), (q % 10000).cast("long"))


def _stager(spark: SparkSession, path: str | None) -> Callable[[DataFrame], DataFrame] | None:
    return None if path is None else (lambda df: _stage(spark, df, path))


def country_predictions(spark: SparkSession, training: DataFrame, seed: int = 42,
                        split_path: str | None = None) -> DataFrame:
    """Split on country, fit the lookup on the training part, predict the test part."""
    train, test, _ = models.split_rows(training, "country", seed, _stager(spark, split_path))
    return models.predict_country(test, models.fit_country_lookup(train))


def income_predictions(spark: SparkSession, training: DataFrame, seed: int = 42,
                       split_path: str | None = None) -> DataFrame:
    """Split on income, fit the tree on the training part, predict the test part."""
    train, test, _ = models.split_rows(training, "income", seed, _stager(spark, split_path))
    return models.predict_income(models.fit_income_tree(train, "income", seed=seed), test)


def accuracy_table(country: DataFrame, income: DataFrame, rows: int) -> DataFrame:
    """``(model, accuracy, rows, correct, test_rows)``; rows counts the whole training set."""
    parts = [models.accuracy_counts(country, "actual_country", "predicted_country").withColumn("model", F.lit("country")),
             models.accuracy_counts(income, "actual_income", "predicted_income").withColumn("model", F.lit("income"))]
    both = parts[0].unionByName(parts[1])
    return both.select("model", (F.col("correct") / F.col("test_rows")).alias("accuracy"),
                       F.lit(rows).cast("long").alias("rows"), "correct", "test_rows")


def metric_lines(accuracy: DataFrame) -> DataFrame:
    """``(ord, line)``: the four 'key=value' lines in their fixed order:
    country_model_accuracy, country_model_rows, income_model_accuracy, income_model_rows."""
    acc = accuracy.select(
        "model",
        F.concat(F.col("model"), F.lit("_model_accuracy="), four_decimals(F.col("correct"), F.col("test_rows"))).alias("a"),
        F.concat(F.col("model"), F.lit("_model_rows="), F.col("rows").cast("string")).alias("r"),
        F.when(F.col("model") == "country", 0).otherwise(2).alias("base"))
    return acc.select(F.explode(F.array(
        F.struct((F.col("base")).alias("ord"), F.col("a").alias("line")),
        F.struct((F.col("base") + 1).alias("ord"), F.col("r").alias("line")),
    )).alias("m")).select("m.ord", "m.line")


def export_metrics(metrics: DataFrame, path: str) -> None:
    """Write the four metric lines, in order, as one text file (four rows, one partition)."""
    metrics.orderBy("ord").coalesce(1).select("line").write.mode("overwrite").text(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """``(name, value)``: the metric lines split at the first '='."""
    lines = spark.read.text(path)
    return lines.select(F.substring_index("value", "=", 1).alias("name"),
                        F.expr("substring(value, instr(value, '=') + 1)").alias("value"))


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(model, client_ip, actual, predicted)`` from both prediction CSV folders."""
    out = out_dir.rstrip("/")
    country = read_csv(spark, f"{out}/country_predictions").select(
        F.lit("country").alias("model"), "client_ip", F.col("actual_country").alias("actual"),
        F.col("predicted_country").alias("predicted"))
    income = read_csv(spark, f"{out}/income_predictions").select(
        F.lit("income").alias("model"), "client_ip", F.col("actual_income").alias("actual"),
        F.col("predicted_income").alias("predicted"))
    both = country.unionByName(income)
    # An empty field reads back as text '' (the writer writes empty strings and nulls alike).
    return both.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in both.columns])


def run_model_training(spark: SparkSession, training: DataFrame, out_dir: str, seed: int = 42) -> ModelRun:
    """Train and score both models, writing predictions CSVs and the metric lines below ``out_dir``.

    Fails with ``ValueError`` when the training set has fewer than 5 rows or a
    target has fewer than 2 classes.
    """
    out = out_dir.rstrip("/")
    training = _stage(spark, training, f"{out}/_staging/training_set")
    rows = training.count()
    country = _stage(spark, country_predictions(spark, training, seed, f"{out}/_staging/country_split"),
                     f"{out}/_staging/country")
    income = _stage(spark, income_predictions(spark, training, seed, f"{out}/_staging/income_split"),
                    f"{out}/_staging/income")
    write_csv(country.select(*COUNTRY_CSV_COLUMNS), f"{out}/country_predictions")
    write_csv(income.select(*INCOME_CSV_COLUMNS), f"{out}/income_predictions")
    accuracy = _stage(spark, accuracy_table(country, income, rows), f"{out}/_staging/accuracy")
    export_metrics(metric_lines(accuracy), f"{out}/metrics")
    return ModelRun(country, income, accuracy)


def income_feature_study(spark: SparkSession, training: DataFrame, out_dir: str, feature_lists: Mapping[str, Sequence[str]] | None = None,
                         seed: int = 42, trees_at_once: int = 4) -> DataFrame:
    """``(left_out, test_rows, correct_rows, accuracy)``: how the income tree does with each list of features.

    ``feature_lists`` names the lists; by default all features as ``(none)``,
    and for each feature the list without it.  All trees share one split and
    one encoding of the rows.  The test predictions of each list go to ``out_dir`` as CSV.
    """
    every = models.INCOME_FEATURES
    lists = feature_lists or {"(none)": every} | {f: [g for g in every if g != f] for f in every}
    out = out_dir.rstrip("/")
    training = _stage(spark, training, f"{out}/_staging/training_set")
    train, test, _ = models.split_rows(training, "income", seed, _stager(spark, f"{out}/_staging/split"))
    with models.encoded_training_rows(train, "income", seed) as (encoded, encoder):
        def accuracy_without(name: str) -> tuple:
            tree = models.fit_tree(encoded, encoder, lists[name], seed=seed)
            predictions = _stage(spark, models.predict_income(tree, test), f"{out}/_staging/without={name}")
            write_csv(predictions.select(*INCOME_CSV_COLUMNS), f"{out}/predictions/without={name}")
            counts = models.accuracy_counts(predictions, "actual_income", "predicted_income").first()
            return name, counts["test_rows"], counts["correct"], counts["correct"] / counts["test_rows"]

        # A tree is a long row of short jobs; several at once keep the cores busy.
        with ThreadPoolExecutor(trees_at_once) as pool:
            rows = list(pool.map(inheritable_thread_target(spark)(accuracy_without), lists))
    return spark.createDataFrame(rows, "left_out string, test_rows long, correct_rows long, accuracy double")


def score_requests(spark: SparkSession, training: DataFrame, requests: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """``(id, client_ip, predicted_country, predicted_income)`` for new requests, given as rows of the request log.

    Both models are fitted on the whole training set, saved below ``out_dir``
    and read back for scoring.  The income tree gets the predicted country.
    """
    out = out_dir.rstrip("/")
    training = _stage(spark, training, f"{out}/_staging/training_set")
    for target in ("country", "income"):
        models.require_trainable(models.collect_profile(training, target))
    lookup = _stage(spark, models.fit_country_lookup(training), f"{out}/country_model")
    models.fit_income_tree(training, "income", seed=seed).save(spark, f"{out}/income_model")
    tree = models.IncomeModel.load(spark, f"{out}/income_model")
    located = models.add_country(requests.withColumn("age", parse_ascii_int(F.col("age_group"), "int")), lookup)
    scored = tree.transform(located.withColumn("country", F.col("predicted_country")))
    return scored.select("id", "client_ip", "predicted_country", F.col("_predicted").alias("predicted_income"))
