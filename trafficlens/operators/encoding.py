"""String features with any number of values as a fixed number of columns for a tree.

A tree keeps statistics for every category of a feature, so a feature like the
client IP makes it grow with the traffic.  Here only the most frequent values,
found by a sketch of fixed size, are categories of their own; all others share
one.  What would be lost with the others comes back as numbers: for each class
of the target, its share among the rows with the same value.

For training rows these shares count only rows that come earlier in a seeded
order.  A row's own class is never part of its features, which a tree would
learn by heart.  New rows get the shares of all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OTHER = ""  # categories are never empty: they begin with the column's name
TRACKED = 8_192
STATISTICS = "feature string, value string, n long, counts array<long>"


def category(col: str) -> Column:
    """A feature's value as the category 'column=value'; null counts as ''."""
    return F.concat(F.lit(f"{col}="), F.coalesce(F.col(col), F.lit("")))


def frequent_values(rows: DataFrame, features: Sequence[str], most: int) -> dict[str, list[str]]:
    """At most ``most`` of the most frequent categories of each feature, in one pass and with sketches of fixed size."""
    if not features:
        return {}
    rows = rows.select(*[category(f).alias(f) for f in features])
    found = rows.agg(*[F.expr(f"approx_top_k(`{f}`, {max(most, TRACKED // 2)}, {TRACKED})").alias(f) for f in features]).first()
    return {f: [i["item"] for i in sorted(found[f] or [], key=lambda i: (-i["count"], i["item"]))[:most]] for f in features}


@dataclass
class CategoryEncoder:
    """Frequent categories per feature, the target's classes with their shares, and class counts of all other values."""

    frequent: dict[str, list[str]]
    classes: list[str]
    shares: list[float]
    statistics: DataFrame

    @property
    def open_features(self) -> list[str]:
        """Features with values that have no category of their own."""
        return [f for f, values in self.frequent.items() if OTHER in values]

    def columns(self, features: Sequence[str]) -> list[str]:
        """The model columns of the given features: their index, and the shares of all classes but the first."""
        known = [f for f in features if f in self.frequent]
        return [f"{f}_index" for f in known] + [f"{f}_share{k}" for f in known if f in self.open_features for k in range(1, len(self.classes))]

    def _is_rare(self, feature: str) -> Column:
        return ~category(feature).isin([v for v in self.frequent[feature] if v != OTHER])

    def _add_shares(self, rows: DataFrame, feature: str, counts: Column) -> DataFrame:
        """Class shares out of an array of class counts, drawn towards the overall shares by one row's weight."""
        n = F.coalesce(F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
        return rows.withColumns({f"{feature}_share{k}": (F.coalesce(F.get(counts, F.lit(k)), F.lit(0)) + self.shares[k]) / (n + 1)
                                 for k in range(1, len(self.classes))})

    def _add_indexes(self, rows: DataFrame, unseen: str) -> DataFrame:
        names = list(self.frequent)
        if not names:
            return rows
        rows = rows.withColumns({f"_cat_{f}": F.when(self._is_rare(f) & F.lit(f in self.open_features), OTHER).otherwise(category(f)) for f in names})
        model = StringIndexerModel.from_arrays_of_labels([self.frequent[f] for f in names], [f"_cat_{f}" for f in names],
                                                         [f"{f}_index" for f in names], handleInvalid=unseen)
        return model.transform(rows).drop(*[f"_cat_{f}" for f in names])

    def encode_training(self, rows: DataFrame, label: str, key: str, seed: int) -> DataFrame:
        """Training rows with the model columns; ``label`` holds the number of the row's class."""
        for feature in self.open_features:
            # Each frequent value's row is a group of its own, so no group is large.
            group = F.when(self._is_rare(feature), category(feature)).otherwise(F.col(key).cast("string"))
            before = Window.partitionBy(group).orderBy(F.xxhash64(key, F.lit(seed)), key).rowsBetween(Window.unboundedPreceding, -1)
            counts = F.array(*[F.coalesce(F.sum((F.col(label) == k).cast("long")).over(before), F.lit(0)) for k in range(len(self.classes))])
            rows = self._add_shares(rows.withColumn("_counts", counts), feature, F.col("_counts")).drop("_counts")
        return self._add_indexes(rows, unseen="error")

    def encode(self, rows: DataFrame) -> DataFrame:
        """New rows with the model columns; values that training never saw get the overall shares."""
        for feature in self.open_features:
            known = self.statistics.where(F.col("feature") == feature).select(F.col("value").alias("_value"), F.col("counts").alias("_counts"))
            joined = rows.join(known, F.when(self._is_rare(feature), category(feature)) == F.col("_value"), "left")
            rows = self._add_shares(joined, feature, F.col("_counts")).drop("_value", "_counts")
        return self._add_indexes(rows, unseen="keep")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder below ``path``."""
        self.statistics.write.mode("overwrite").parquet(f"{path}/statistics")
        rows = [(f, i, v, None) for f, values in self.frequent.items() for i, v in enumerate(values)]
        rows += [(None, i, c, s) for i, (c, s) in enumerate(zip(self.classes, self.shares))]
        spark.createDataFrame(rows, "feature string, place int, value string, share double").coalesce(1).write.mode("overwrite").parquet(f"{path}/values")

    @staticmethod
    def load(spark: SparkSession, path: str) -> CategoryEncoder:
        rows = spark.read.parquet(f"{path}/values").orderBy("place").collect()
        frequent: dict[str, list[str]] = {}
        for r in rows:
            if r.feature is not None:
                frequent.setdefault(r.feature, []).append(r.value)
        classes = [r for r in rows if r.feature is None]
        return CategoryEncoder(frequent, [r.value for r in classes], [r.share for r in classes], spark.read.parquet(f"{path}/statistics"))


def fit_encoder(rows: DataFrame, features: Sequence[str], target: str, most: int) -> CategoryEncoder:
    """Learn the encoding of ``features`` from training rows; ``most`` bounds the categories of each one, the shared one included."""
    spark = rows.sparkSession
    by_class = {r[0]: r[1] for r in rows.groupBy(F.coalesce(target, F.lit(""))).count().collect()}
    classes, total = sorted(by_class), sum(by_class.values())
    encoder = CategoryEncoder(frequent_values(rows, features, most - 1), classes, [by_class[c] / total for c in classes], spark.createDataFrame([], STATISTICS))
    if features:
        has_rare = rows.agg(*[F.bool_or(encoder._is_rare(f)).alias(f) for f in features]).first()
        for feature in features:
            if has_rare[feature]:
                encoder.frequent[feature].append(OTHER)
    rare = [F.when(encoder._is_rare(f), F.struct(F.lit(f).alias("feature"), category(f).alias("value"))) for f in encoder.open_features]
    if rare:
        values = rows.select(F.coalesce(target, F.lit("")).alias("class"), F.explode(F.filter(F.array(*rare), lambda v: v.isNotNull())).alias("v"))
        encoder.statistics = values.groupBy("v.feature", "v.value").agg(
            F.count("*").alias("n"), F.array(*[F.count_if(F.col("class") == c) for c in classes]).alias("counts"))
    return encoder
