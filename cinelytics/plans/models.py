"""Regression jobs on the car records: the horsepower model fitted by decayed gradient
descent, its metrics, sweeps and snapshots, and fuel-economy models (linear one-hot,
multivariate, polynomial and tree)."""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import features, regression
from cinelytics.plans.records import (CARS_SQL_CTE, CATEGORICAL, HASH_BUCKET_SQL, NUMERIC, car_records,
                                      complete_records, with_split)
from cinelytics.session import materialize, new_work_dir

HP_STEP = 1e-6
HP_MAX_ITERATIONS = 200
ITERATION_BUDGETS = [1, 5, 10, 20, 50, 100, 500, 1000, 2000, 3000]
STEP_SIZES = [1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0]
STEP_SWEEP_ITERATIONS = 100
SNAPSHOT_EVERY = 50
PENALTIES = [0.0, 1000.0, 10000.0, 100000.0]
TREE_FEATURES = ["cylinders", "model_year", "origin", "displacement", "horsepower", "weight", "acceleration"]
TREE_DEPTH = 5
TREE_BINS = 32
POLY_DEGREES = [1, 2, 3]


def horsepower_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed car records with displacement and horsepower, labelled with their split."""
    cars = with_split(car_records(spark, root)[0])
    return cars.where(F.col("displacement").isNotNull() & F.col("horsepower").isNotNull())


def _fit_horsepower(rows: DataFrame, step: float = HP_STEP, max_iterations: int = HP_MAX_ITERATIONS):
    m = regression.dense_moments(rows.where(F.col("split") == "train"), ["displacement"], "horsepower")
    return m, regression.decayed_descent(m, step, max_iterations)


def linreg_decayed_gd(spark: SparkSession, root: str) -> DataFrame:
    """Horsepower from displacement: w after decayed full-batch descent, iterations run, n_train."""
    m, run = _fit_horsepower(horsepower_rows(spark, root))
    return spark.createDataFrame([(run.iterations, float(run.final[0]), m.n)],
                                 "iterations int, weight double, n_train bigint")


def _test_metrics(test: DataFrame, weights: dict[str, float], biases: dict[str, float] | None = None) -> DataFrame:
    def known(x: float) -> Column:
        return F.lit(x if math.isfinite(x) else float("nan"))

    preds = {k: known(w) * F.col("displacement") + known((biases or {}).get(k, 0.0)) for k, w in weights.items()}
    return regression.log_error_metrics(test, preds, F.col("horsepower"))


def _rmsle(key: str, weight: float) -> tuple:
    bad = (F.col(f"{key}__invalid") > 0) | F.lit(not math.isfinite(weight))
    return bad, F.when(bad, F.lit(None)).otherwise(F.sqrt(F.col(f"{key}__msle")))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test mse, mae and rmsle of the horsepower model, with invalid predictions counted."""
    rows = horsepower_rows(spark, root)
    _, run = _fit_horsepower(rows)
    w = float(run.final[0])
    agg = _test_metrics(rows.where(F.col("split") == "test"), {"m": w})
    bad, rmsle = _rmsle("m", w)
    return agg.select(
        F.col("n").alias("n_test"), F.col("m__mse").alias("mse"), F.col("m__mae").alias("mae"),
        rmsle.alias("rmsle"), F.col("m__invalid").alias("n_invalid"), bad.alias("diverged"),
    )


def residual_report(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted horsepower and squared error per test car."""
    rows = horsepower_rows(spark, root)
    _, run = _fit_horsepower(rows)
    p = F.lit(float(run.final[0])) * F.col("displacement")
    return rows.where(F.col("split") == "test").select(
        "line_no", F.col("horsepower").alias("actual"), p.alias("predicted"),
        F.pow(F.col("horsepower") - p, 2).alias("squared_error"),
    )


def sweep_iterations(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSLE after each iteration budget; one descent with snapshots serves every budget."""
    rows = horsepower_rows(spark, root)
    _, run = _fit_horsepower(rows, max_iterations=max(ITERATION_BUDGETS))
    picks = {k: run.weights[min(k, run.iterations) - 1][0] for k in ITERATION_BUDGETS}
    agg = _test_metrics(rows.where(F.col("split") == "test"), {f"k{k}": float(w) for k, w in picks.items()})
    parts = []
    for k, w in picks.items():
        bad, rmsle = _rmsle(f"k{k}", float(w))
        parts.append(F.struct(F.lit(k).alias("max_iterations"), F.lit(min(k, run.iterations)).alias("iterations"),
                              F.lit(regression.finite_or_null(w)).cast("double").alias("weight"),
                              rmsle.alias("rmsle"), bad.alias("diverged")))
    return agg.select(F.explode(F.array(*parts)).alias("r")).select(
        F.col("r.max_iterations").cast("int").alias("max_iterations"), F.col("r.iterations").cast("int").alias("iterations"), "r.weight", "r.rmsle", "r.diverged"
    )


def sweep_step_size(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSLE for each step size at 100 iterations; diverging runs are flagged, not dropped."""
    rows = horsepower_rows(spark, root)
    m = regression.dense_moments(rows.where(F.col("split") == "train"), ["displacement"], "horsepower")
    runs = {s: regression.decayed_descent(m, s, STEP_SWEEP_ITERATIONS) for s in STEP_SIZES}
    weights = {f"s{i}": float(r.final[0]) for i, r in enumerate(runs.values())}
    agg = _test_metrics(rows.where(F.col("split") == "test"), weights)
    parts = []
    for i, (s, r) in enumerate(runs.items()):
        w = float(r.final[0])
        bad, rmsle = _rmsle(f"s{i}", w)
        parts.append(F.struct(F.lit(s).alias("step"), F.lit(r.iterations).alias("iterations"),
                              F.lit(regression.finite_or_null(w)).cast("double").alias("weight"),
                              rmsle.alias("rmsle"), bad.alias("diverged")))
    return agg.select(F.explode(F.array(*parts)).alias("r")).select(
        F.col("r.step").cast("double").alias("step"), F.col("r.iterations").cast("int").alias("iterations"), "r.weight", "r.rmsle", "r.diverged"
    )


def sweep_penalty_intercept(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSLE of the horsepower model for each L2 penalty, with and without an intercept.

    The penalty shrinks the intercept too. All fits come from the moments of one scan.
    """
    rows = horsepower_rows(spark, root).withColumn("one", F.lit(1.0))
    both = regression.dense_moments(rows.where(F.col("split") == "train"), ["displacement", "one"], "horsepower")
    slope_only = regression.Moments(both.n, both.gram[:1, :1], both.b[:1], both.yy)
    grid = [(penalty, intercept) for penalty in PENALTIES for intercept in (False, True)]
    runs = [regression.decayed_descent(both if intercept else slope_only, HP_STEP, HP_MAX_ITERATIONS, l2=penalty) for penalty, intercept in grid]
    weights = {f"f{i}": float(run.final[0]) for i, run in enumerate(runs)}
    biases = {f"f{i}": float(run.final[1]) if intercept else 0.0 for i, (run, (_, intercept)) in enumerate(zip(runs, grid))}
    parts = []
    for (penalty, intercept), run, key in zip(grid, runs, weights):
        bad, rmsle = _rmsle(key, weights[key] + biases[key])
        parts.append(F.struct(F.lit(penalty).alias("penalty"), F.lit(intercept).alias("intercept"), F.lit(run.iterations).alias("iterations"),
                              F.lit(regression.finite_or_null(weights[key])).cast("double").alias("weight"),
                              F.lit(regression.finite_or_null(biases[key])).cast("double").alias("bias"), rmsle.alias("rmsle"), bad.alias("diverged")))
    return _test_metrics(rows.where(F.col("split") == "test"), weights, biases).select(F.inline(F.array(*parts)))


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Weight, training loss and test mse after every iteration of the horsepower fit.

    Both losses are quadratic in w, so the train and test moments of one scan give
    every iteration's values exactly.
    """
    rows = horsepower_rows(spark, root)
    m, run = _fit_horsepower(rows)
    t = regression.dense_moments(rows.where(F.col("split") == "test"), ["displacement"], "horsepower")
    data = [(i + 1, float(w[0]), m.mse(w) / 2.0, t.mse(w)) for i, w in enumerate(run.weights)]
    return spark.createDataFrame(data, "iteration int, weight double, train_loss double, test_mse double")


def model_save_restore(spark: SparkSession, root: str) -> DataFrame:
    """Saves the horsepower weight every 50 iterations and at the end, restores the final
    snapshot in a new session and scores the test rows with both weights."""
    rows = horsepower_rows(spark, root)
    _, run = _fit_horsepower(rows)
    folder = new_work_dir(spark, "hp-model")
    keep = sorted({t for t in range(SNAPSHOT_EVERY, run.iterations + 1, SNAPSHOT_EVERY)} | {run.iterations})
    snaps = [(t, "w", float(run.weights[t - 1][0])) for t in keep]
    spark.createDataFrame(snaps, "iteration int, name string, value double").write.partitionBy("iteration").parquet(folder)

    fresh = spark.newSession()
    stored = fresh.read.parquet(folder)
    last = stored.agg(F.max("iteration")).first()[0]
    restored = stored.where((F.col("iteration") == last) & (F.col("name") == "w")).first()["value"]
    before, after = float(run.final[0]), float(restored)
    test = rows.where(F.col("split") == "test")
    return test.select(
        "line_no",
        (F.lit(before) * F.col("displacement")).alias("predicted_before"),
        (F.lit(after) * F.col("displacement")).alias("predicted_after"),
    )


def simple_linear_gd_fit(spark: SparkSession, root: str) -> DataFrame:
    """Slope and intercept minimising the training mean squared error (the descent's limit)."""
    train = horsepower_rows(spark, root).where(F.col("split") == "train")
    fit = train.agg(
        F.regr_slope("horsepower", "displacement").alias("slope"),
        F.regr_intercept("horsepower", "displacement").alias("intercept"),
    ).first()
    slope, intercept = F.lit(fit["slope"]).cast("double"), F.lit(fit["intercept"]).cast("double")
    resid = F.col("horsepower") - (slope * F.col("displacement") + intercept)
    return train.agg(F.avg(resid * resid).alias("mse"), F.count(F.lit(1)).alias("n_train")).select(
        slope.alias("slope"), intercept.alias("intercept"), "mse", "n_train"
    )


def _complete_split(spark: SparkSession, root: str) -> DataFrame:
    return with_split(complete_records(car_records(spark, root)[0]))


def three_feature_regression(spark: SparkSession, root: str) -> DataFrame:
    """Fuel economy from displacement, horsepower and weight with a bias, by the normal equations."""
    cars = _complete_split(spark, root).where(F.col("displacement").isNotNull() & F.col("weight").isNotNull())
    cols = ["displacement", "horsepower", "weight"]
    design = cars.withColumn("one", F.lit(1.0))
    m = regression.dense_moments(design.where(F.col("split") == "train"), cols + ["one"], "mpg")
    coef = regression.least_squares(m)
    pred = sum((F.lit(float(c)) * F.col(n) for c, n in zip(coef[:3], cols)), F.lit(float(coef[3])))
    err = F.pow(pred - F.col("mpg"), 2)
    return cars.agg(
        F.avg(F.when(F.col("split") == "train", err)).alias("train_mse"),
        F.avg(F.when(F.col("split") == "test", err)).alias("test_mse"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).select(
        *[F.lit(float(c)).alias(f"coef_{n}") for c, n in zip(coef[:3], cols)],
        F.lit(float(coef[3])).alias("bias"), "train_mse", "test_mse",
        F.col("n_train").cast("long"), F.col("n_test").cast("long"),
    )


def polynomial_fits(spark: SparkSession, root: str) -> DataFrame:
    """Fuel economy as polynomials of degree 1-3 in horsepower, fitted exactly.

    Horsepower is standardised before the moments are taken, which keeps the normal
    equations well conditioned; coefficients are mapped back to powers of horsepower.
    """
    cars = _complete_split(spark, root)
    train = cars.where(F.col("split") == "train")
    stats = train.agg(F.avg("horsepower").alias("mu"), F.stddev_pop("horsepower").alias("sd")).first()
    mu, sd = float(stats["mu"]), float(stats["sd"]) or 1.0
    z = (F.col("horsepower") - F.lit(mu)) / F.lit(sd)
    top = max(POLY_DEGREES)
    design = train.select(*[F.pow(z, k).alias(f"z{k}") for k in range(top + 1)], "mpg")
    m = regression.dense_moments(design, [f"z{k}" for k in range(top + 1)], "mpg")
    rows, preds = [], {}
    for d in POLY_DEGREES:
        a = np.linalg.solve(m.gram[: d + 1, : d + 1], m.b[: d + 1])
        coef = np.zeros(d + 1)
        for k, ak in enumerate(a):
            for j in range(k + 1):  # (x − mu)^k / sd^k expanded in powers of x
                coef[j] += ak * math.comb(k, j) * (-mu) ** (k - j) / sd**k
        rows.append((d, [float(c) for c in coef]))
        preds[d] = sum((F.lit(float(ak)) * F.pow(z, k) for k, ak in enumerate(a)), F.lit(0.0))
    aggs = []
    for d, p in preds.items():
        err = F.pow(p - F.col("mpg"), 2)
        aggs += [F.avg(F.when(F.col("split") == "train", err)).alias(f"tr{d}"),
                 F.avg(F.when(F.col("split") == "test", err)).alias(f"te{d}")]
    agg = cars.agg(*aggs)
    parts = [F.struct(F.lit(d).alias("degree"), F.array(*[F.lit(c) for c in coef]).alias("coefficients"),
                      F.col(f"tr{d}").alias("train_mse"), F.col(f"te{d}").alias("test_mse")) for d, coef in rows]
    return agg.select(F.explode(F.array(*parts)).alias("r")).select(
        F.col("r.degree").cast("int").alias("degree"), "r.coefficients", "r.train_mse", "r.test_mse"
    )


def tree_predictions(cars: DataFrame) -> tuple[DataFrame, DecisionTreeRegressionModel]:
    """Predicted fuel economy of the test records, and the tree fitted on the training records.

    A missing value counts as one less than the column's smallest in training, so that the tree can split it off.
    """
    least = cars.where(F.col("split") == "train").agg(*[F.coalesce(F.min(c) - 1, F.lit(0)).cast("double").alias(c) for c in TREE_FEATURES]).first()
    known = cars.withColumns({f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(least[c])) for c in TREE_FEATURES})
    points = VectorAssembler(inputCols=[f"_{c}" for c in TREE_FEATURES], outputCol="features").transform(known)
    tree = DecisionTreeRegressor(labelCol="mpg", maxDepth=TREE_DEPTH, maxBins=TREE_BINS, impurity="variance", seed=42)
    model = tree.fit(points.where(F.col("split") == "train"))
    found = model.transform(points.where(F.col("split") == "test"))
    return found.select("line_no", F.col("mpg").alias("actual"), F.col("prediction").alias("predicted")), model


def mpg_tree_regression(spark: SparkSession, root: str) -> DataFrame:
    """Predicted fuel economy of test cars from a depth-5 regression tree; depth and node
    count are written beside the predictions."""
    found, tree = tree_predictions(_complete_split(spark, root))
    out = new_work_dir(spark, "mpg-tree")
    spark.createDataFrame([(tree.depth, tree.numNodes)], "depth int, num_nodes int").write.parquet(f"{out}/summary")
    return found


def mpg_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Linear one-hot model by decayed descent and a regression tree; test mse and mae of each."""
    cars = materialize(_complete_split(spark, root), spark, "cars")
    index = materialize(features.category_index(cars, CATEGORICAL), spark, "category-index")
    encoded = materialize(with_split(features.one_hot_features(cars, index, CATEGORICAL, NUMERIC, "mpg")), spark, "mpg-features")
    first = encoded.select("size").first()
    size = first["size"] if first else 0
    train = encoded.where(F.col("split") == "train")
    t0 = time.time()
    run = regression.decayed_descent(regression.SparseRows(train, size), HP_STEP, HP_MAX_ITERATIONS)
    fit_seconds = time.time() - t0
    dot = regression.sparse_dot_udf(run.final)
    linear = encoded.where(F.col("split") == "test").select(
        F.lit("linear").alias("model"), dot("indices", "values").alias("p"), F.col("label").alias("y")
    )
    found, tree = tree_predictions(cars)
    out = new_work_dir(spark, "mpg-models")
    spark.createDataFrame(
        [("linear", run.iterations, None, None, fit_seconds), ("tree", None, tree.depth, tree.numNodes, None)],
        "model string, iterations int, depth int, num_nodes int, fit_seconds double",
    ).write.parquet(f"{out}/summary")
    tree_preds = found.select(F.lit("tree").alias("model"), F.col("predicted").alias("p"), F.col("actual").alias("y"))
    err = F.col("p") - F.col("y")
    return linear.unionByName(tree_preds).groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB): the descent written as a recursive query over the moments.

def _descent_cte(step: str, max_iterations: int) -> str:
    return f"""{CARS_SQL_CTE},
hp AS (SELECT *, CASE WHEN {HASH_BUCKET_SQL} < 20 THEN 'test' ELSE 'train' END AS split
       FROM cars WHERE displacement IS NOT NULL AND horsepower IS NOT NULL),
mom AS (SELECT avg(displacement * displacement) AS sxx, avg(displacement * horsepower) AS sxy,
               count(*) AS n FROM hp WHERE split = 'train'),
gd(t, w, done) AS (
  SELECT 0, 0.0::DOUBLE, false
  UNION ALL
  SELECT t + 1, nw, (t + 1 >= 2 AND abs(nw - w) < 0.001 * greatest(abs(nw), 1.0))
  FROM (SELECT g.t, g.w, g.done, g.w - ({step} / sqrt(g.t + 1)) * (g.w * m.sxx - m.sxy) AS nw FROM gd g, mom m)
  WHERE NOT done AND t < {max_iterations}
),
fit AS (SELECT max(t) AS iterations, arg_max(w, t) AS w FROM gd)"""


HP_DESCENT_CTE = _descent_cte("1e-6", HP_MAX_ITERATIONS)

LINREG_DECAYED_GD_SQL = f"""WITH RECURSIVE {HP_DESCENT_CTE}
SELECT iterations::INTEGER AS iterations, w AS weight, n::BIGINT AS n_train FROM fit, mom"""

SWEEP_PENALTY_INTERCEPT_SQL = f"""WITH RECURSIVE {CARS_SQL_CTE},
hp AS (SELECT *, {HASH_BUCKET_SQL} < 20 AS test FROM cars WHERE displacement IS NOT NULL AND horsepower IS NOT NULL),
mom AS (SELECT avg(displacement * displacement) AS sxx, avg(displacement) AS sx, avg(displacement * horsepower) AS sxy, avg(horsepower) AS sy FROM hp WHERE NOT test),
gd(penalty, intercept, t, w, b, done) AS (
  SELECT penalty::DOUBLE, intercept, 0, 0.0::DOUBLE, 0.0::DOUBLE, false
  FROM unnest({PENALTIES}) AS p(penalty), unnest([false, true]) AS i(intercept)
  UNION ALL
  SELECT penalty, intercept, t + 1, nw, nb, t >= 1 AND sqrt((nw - w) ** 2 + (nb - b) ** 2) < 0.001 * greatest(sqrt(nw ** 2 + nb ** 2), 1.0)
  FROM (SELECT g.*, w * (1 - eta * penalty) - eta * (w * sxx + b * sx - sxy) AS nw,
          CASE WHEN intercept THEN b * (1 - eta * penalty) - eta * (w * sx + b - sy) ELSE 0.0 END AS nb
        FROM (SELECT *, {HP_STEP} / sqrt(t + 1) AS eta FROM gd) g, mom)
  WHERE NOT done AND t < {HP_MAX_ITERATIONS}
),
fit AS (SELECT penalty, intercept, max(t) AS iterations, arg_max(w, t) AS weight, arg_max(b, t) AS bias FROM gd GROUP BY penalty, intercept)
SELECT penalty, intercept, iterations::INTEGER AS iterations, weight, bias,
  CASE WHEN bool_or(p <= -1) THEN NULL ELSE sqrt(avg(pow(ln(greatest(p, -0.999) + 1) - ln(horsepower + 1), 2))) END AS rmsle, bool_or(p <= -1) AS diverged
FROM (SELECT fit.*, horsepower, fit.weight * displacement + bias AS p FROM fit, hp WHERE test)
GROUP BY ALL"""

REGRESSION_METRICS_SQL = f"""WITH RECURSIVE {HP_DESCENT_CTE},
p AS (SELECT w * displacement AS p, horsepower AS y FROM hp, fit WHERE split = 'test')
SELECT count(*)::BIGINT AS n_test, avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
  CASE WHEN count(*) FILTER (WHERE p <= -1) > 0 THEN NULL ELSE sqrt(avg(pow(ln(p + 1) - ln(y + 1), 2))) END AS rmsle,
  count(*) FILTER (WHERE p <= -1)::BIGINT AS n_invalid, count(*) FILTER (WHERE p <= -1) > 0 AS diverged
FROM p"""

RESIDUAL_REPORT_SQL = f"""WITH RECURSIVE {HP_DESCENT_CTE}
SELECT line_no, horsepower AS actual, w * displacement AS predicted, pow(horsepower - w * displacement, 2) AS squared_error
FROM hp, fit WHERE split = 'test'"""

TRAINING_HISTORY_SQL = f"""WITH RECURSIVE {HP_DESCENT_CTE}
SELECT g.t::INTEGER AS iteration, g.w AS weight,
  (SELECT avg(pow(g.w * displacement - horsepower, 2)) / 2 FROM hp WHERE split = 'train') AS train_loss,
  (SELECT avg(pow(g.w * displacement - horsepower, 2)) FROM hp WHERE split = 'test') AS test_mse
FROM gd g WHERE g.t >= 1"""

MODEL_SAVE_RESTORE_SQL = f"""WITH RECURSIVE {HP_DESCENT_CTE}
SELECT line_no, w * displacement AS predicted_before, w * displacement AS predicted_after
FROM hp, fit WHERE split = 'test'"""

SIMPLE_LINEAR_GD_FIT_SQL = f"""WITH {CARS_SQL_CTE},
hp AS (SELECT * FROM cars WHERE displacement IS NOT NULL AND horsepower IS NOT NULL AND {HASH_BUCKET_SQL} >= 20),
f AS (SELECT regr_slope(horsepower, displacement) AS slope, regr_intercept(horsepower, displacement) AS intercept,
             count(*)::BIGINT AS n_train FROM hp)
SELECT slope, intercept, avg(pow(horsepower - (slope * displacement + intercept), 2)) AS mse, n_train
FROM hp, f GROUP BY slope, intercept, n_train"""
