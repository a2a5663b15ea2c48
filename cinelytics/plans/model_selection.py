"""Chooses the fuel-economy model by cross-validation, and fills in the mpg that records lack."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.hashing import hash_bucket
from cinelytics.operators import regression
from cinelytics.plans.models import tree_predictions
from cinelytics.plans.records import car_records
from cinelytics.session import materialize, new_work_dir

FOLDS = 5
#: Terms of each linear model; a number is a power of horsepower.
LINEAR_MODELS: dict[str, list[int | str]] = {"poly1": [0, 1], "poly2": [0, 1, 2], "poly3": [0, 1, 2, 3], "three_feature": [0, 1, "displacement", "weight"]}
TERMS = [0, 1, 2, 3, "displacement", "weight"]
MODELS = [*LINEAR_MODELS, "tree"]


def _with_terms(cars: DataFrame, known: DataFrame) -> DataFrame:
    """Adds a column ``x_<term>`` per term, scaled by the mean and deviation in ``known``.

    Scaling changes no prediction of a model with a constant, but keeps its equations well conditioned.
    """
    columns = ["horsepower", "displacement", "weight"]
    stats = known.agg(*[F.avg(c).alias(f"{c}_mean") for c in columns], *[F.stddev_pop(c).alias(f"{c}_sd") for c in columns]).first()
    scaled = {c: (F.col(c) - F.lit(stats[f"{c}_mean"] or 0.0)) / F.lit(stats[f"{c}_sd"] or 1.0) for c in columns}
    return cars.withColumns({f"x_{t}": scaled[t] if isinstance(t, str) else F.pow(scaled["horsepower"], t) for t in TERMS})


def _linear_prediction(train: regression.Moments, model: str) -> Column:
    """mpg by a linear model with the least squared error on the rows that ``train`` sums up."""
    at = [TERMS.index(t) for t in LINEAR_MODELS[model]]
    part = regression.Moments(train.n, train.gram[np.ix_(at, at)], train.b[at], train.yy)
    return reduce(Column.__add__, [F.lit(float(w)) * F.col(f"x_{t}") for w, t in zip(regression.least_squares(part), LINEAR_MODELS[model])])


def cross_validate(cars: DataFrame) -> DataFrame:
    """(model, n, mse, mae): errors of each model over all ``cars``, each predicted by a fit on the folds without it.

    ``cars`` is a stored table without nulls, and its records fall into two folds at least. The folds' moments are summed
    up in one scan, which gives every linear fit; the tree is fitted once for each fold.
    """
    fold = hash_bucket("line_no", buckets=FOLDS)
    terms = _with_terms(cars, cars)
    parts = regression.moments_by_fold(terms, [f"x_{t}" for t in TERMS], "mpg", fold, FOLDS)
    others = [regression.pooled(parts[:k] + parts[k + 1:]) for k in range(FOLDS)]
    predicted = [F.element_at(F.array(*[_linear_prediction(m, model) for m in others]), fold + 1).alias(model) for model in LINEAR_MODELS]
    linear = terms.select(F.col("mpg").alias("actual"), *predicted).unpivot("actual", list(LINEAR_MODELS), "model", "predicted")
    for k in [k for k in range(FOLDS) if parts[k].n]:
        found, _ = tree_predictions(cars.withColumn("split", F.when(fold == k, "test").otherwise("train")))
        linear = linear.unionByName(found.select("actual", F.lit("tree").alias("model"), "predicted"))
    error = F.col("predicted") - F.col("actual")
    return linear.groupBy("model").agg(F.count("*").alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"))


def predicted_mpg(cars: DataFrame, lacking: DataFrame, model: str) -> DataFrame:
    """(line_no, predicted): mpg of the records ``lacking`` it, by a model fitted on all ``cars``."""
    if model == "tree":
        both = cars.withColumn("split", F.lit("train")).unionByName(lacking.withColumn("split", F.lit("test")))
        return tree_predictions(both)[0].select("line_no", "predicted")
    train = regression.dense_moments(_with_terms(cars, cars), [f"x_{t}" for t in TERMS], "mpg")
    return _with_terms(lacking, cars).select("line_no", _linear_prediction(train, model).alias("predicted"))


def mpg_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Errors of five fuel-economy models under five-fold cross-validation, and which is chosen: the least squared error.

    The chosen model is fitted anew on all records; its mpg for each record that lacks nothing else is written as a table.
    """
    parsed = materialize(car_records(spark, root)[0], spark, "cars")
    others = [c for c in parsed.columns if c != "mpg"]
    cars, lacking = parsed.dropna(), parsed.dropna(subset=others).where("mpg IS NULL")
    errors = {r["model"]: r for r in cross_validate(cars).collect()}
    best = min(MODELS, key=lambda m: errors[m]["mse"])
    predicted_mpg(cars, lacking, best).withColumn("model", F.lit(best)).write.parquet(new_work_dir(spark, "filled-mpg"))
    rows = [(m, errors[m]["n"], errors[m]["mse"], errors[m]["mae"], m == best) for m in MODELS]
    return spark.createDataFrame(rows, "model string, n long, mse double, mae double, chosen boolean")
