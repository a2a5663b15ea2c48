"""Laws of the fitted models, and vector statistics on small vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from cinelytics.operators import regression, vectors
from cinelytics.plans.records import CATEGORICAL, NUMERIC, car_one_hot_features, complete_car_records
from cinelytics.plans import models


def test_descent_from_moments_equals_row_by_row_gradients(spark, sf01):
    rows = models.horsepower_rows(spark, sf01).where(F.col("split") == "train").select("displacement", "horsepower")
    data = np.array([(r.displacement, r.horsepower) for r in rows.collect()])
    x, y = data[:, 0], data[:, 1]
    w, prev = 0.0, None
    for t in range(1, 201):
        new = w - (1e-6 / math.sqrt(t)) * np.mean((w * x - y) * x)
        if t >= 2 and abs(new - w) < 0.001 * max(abs(new), 1.0):
            w = new
            break
        w, prev = new, w
    got = models.linreg_decayed_gd(spark, sf01).first()
    assert got.iterations == t and abs(got.weight - w) < 1e-9 * max(1.0, abs(w))


def test_training_loss_never_rises_and_history_ends_at_the_fit(spark, sf01):
    hist = [r for r in models.training_history(spark, sf01).orderBy("iteration").collect()]
    assert all(b.train_loss <= a.train_loss + 1e-9 for a, b in zip(hist, hist[1:]))
    assert hist[-1].weight == models.linreg_decayed_gd(spark, sf01).first().weight


def test_step_sweep_flags_divergence_and_keeps_every_step(spark, sf01):
    rows = {r.step: r for r in models.sweep_step_size(spark, sf01).collect()}
    assert len(rows) == 8
    assert rows[1.0].diverged and rows[1.0].rmsle is None
    assert not rows[1e-6].diverged and rows[1e-6].rmsle > 0


def test_iteration_sweep_is_flat_after_the_early_stop(spark, sf01):
    rows = sorted(models.sweep_iterations(spark, sf01).collect(), key=lambda r: r.max_iterations)
    stopped = [r for r in rows if r.iterations < r.max_iterations]
    assert stopped and all(r.weight == stopped[0].weight and r.rmsle == stopped[0].rmsle for r in stopped)


def test_least_squares_fits_match_numpy(spark, sf01):
    cars = models._complete_split(spark, sf01).where(F.col("displacement").isNotNull() & F.col("weight").isNotNull())
    tr = np.array([(r.displacement, r.horsepower, r.weight, r.mpg) for r in cars.where(F.col("split") == "train").collect()])
    design = np.column_stack([tr[:, :3], np.ones(len(tr))])
    coef = np.linalg.lstsq(design, tr[:, 3], rcond=None)[0]
    got = models.three_feature_regression(spark, sf01).first()
    assert np.allclose([got.coef_displacement, got.coef_horsepower, got.coef_weight, got.bias], coef, rtol=1e-6, atol=1e-9)
    polys = sorted(models.polynomial_fits(spark, sf01).collect(), key=lambda r: r.degree)
    assert all(b.train_mse <= a.train_mse + 1e-9 for a, b in zip(polys, polys[1:]))
    for p in polys:
        ref = np.polyfit(tr[:, 1], tr[:, 3], p.degree)[::-1]
        assert np.allclose(p.coefficients, ref, rtol=1e-5, atol=1e-9)


def test_tree_and_linear_models_obey_their_laws(spark, sf01):
    cars = models._complete_split(spark, sf01)
    train_mean = cars.where(F.col("split") == "train").agg(F.avg("mpg")).first()[0]
    preds = models.mpg_tree_regression(spark, sf01)
    stats = preds.agg(F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("mse"),
                      F.avg(F.pow(F.col("actual") - F.lit(train_mean), 2)).alias("base"),
                      F.count_distinct("predicted").alias("k")).first()
    assert stats.mse < stats.base and stats.k <= 32


def _one_hot(rows):
    """One-hot blocks and numeric columns of car records, in plain Python."""
    blocks = [sorted({str(r[c]) for r in rows if r[c] is not None}) for c in CATEGORICAL]
    return np.array([[float(str(r[c]) == v) for c, values in zip(CATEGORICAL, blocks) for v in values] + [r[c] or 0.0 for c in NUMERIC] for r in rows])


def test_one_hot_features_hold_every_category_and_number(spark, odd):
    rows = complete_car_records(spark, odd).orderBy("line_no").collect()
    x = np.zeros_like(_one_hot(rows))
    for i, r in enumerate(car_one_hot_features(spark, odd).orderBy("line_no").collect()):
        assert r["size"] == x.shape[1] and r["label"] == rows[i]["mpg"]
        x[i, r["indices"]] = r["values"]
    assert (x == _one_hot(rows)).all()


def test_linear_model_equals_a_plain_descent(spark, odd):
    rows = models._complete_split(spark, odd).collect()
    x, y, test = _one_hot(rows), np.array([r["mpg"] for r in rows]), np.array([r["split"] == "test" for r in rows])
    w = np.zeros(x.shape[1])
    for t in range(1, 201):
        before, w = w, w - 1e-6 / np.sqrt(t) * ((x[~test] @ w - y[~test]) @ x[~test]) / (~test).sum()
        if t >= 2 and np.linalg.norm(w - before) < 0.001 * max(np.linalg.norm(w), 1):
            break
    error = x[test] @ w - y[test]
    found = {r["model"]: r for r in models.mpg_regression_job(spark, odd).collect()}
    assert np.allclose([found["linear"]["mse"], found["linear"]["mae"]], [(error**2).mean(), np.abs(error).mean()], rtol=1e-4)  # early steps overshoot and magnify rounding
    assert found["tree"]["mse"] < ((y[test] - y[~test].mean()) ** 2).mean() and found["tree"]["n_test"] == test.sum()


def test_sparse_gradient_equals_the_dense_one(spark):
    df = spark.createDataFrame([([0, 2], [1.0, 3.0], 2.0), ([1, 2], [1.0, -1.0], 1.0), ([], [], 5.0)],
                               "indices array<int>, values array<double>, label double").repartition(3)
    x, w = np.array([[1.0, 0, 3.0, 0], [0, 1.0, -1.0, 0], [0, 0, 0, 0]]), np.array([0.5, -1, 2, 7])
    assert np.allclose(regression.SparseRows(df, 4).gradient(w), (x @ w - [2.0, 1.0, 5.0]) @ x / 3)
    assert regression.SparseRows(df.limit(0), 4).gradient(w).tolist() == [0.0] * 4


def test_tree_splits_off_missing_values(spark):
    rows = [(i, 10.0 + 20 * (i % 2), *[4] * 3, 100.0, 80.0, None if i % 2 else 3000.0 + i, None, "test" if i > 30 else "train") for i in range(40)]
    cars = spark.createDataFrame(rows, "line_no long, mpg double, cylinders int, model_year int, origin int, displacement double, "
                                       "horsepower double, weight double, acceleration double, split string")
    found, _ = models.tree_predictions(cars)
    assert all(r["actual"] == r["predicted"] for r in found.collect()) and found.count() == 9


#: Vectors made up for the test, but for the first pair.
PAIRS = [([32, 12], [-6, 16]), ([1, 2, 4], [2, 4, 8]), ([5, -1, 0, 3], [0, 2, 7, -4]), ([0.5], [-3])]


def test_vector_pair_statistics_on_literal_pairs(spark):
    rows = []
    for i, (a, b) in enumerate(PAIRS):
        rows += [(10 * i, [float(x) for x in a]), (10 * i + 1, [float(x) for x in b])]
    rows += [(100, [0.0, 0.0]), (101, [1.0, 2.0]), (200, [1.0, 2.0, 3.0]), (201, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = {r.id_a: r for r in vectors.pair_stats(df).collect()}
    for i, (a, b) in enumerate(PAIRS):
        r, na, nb = got[10 * i], np.linalg.norm(a), np.linalg.norm(b)
        assert np.allclose([r.std_a, r.std_b, r.norm_a, r.norm_b, r.cosine, r.covariance],
                           [np.std(a), np.std(b), na, nb, np.dot(a, b) / na / nb, np.cov(a, b, ddof=0)[0, 1]], atol=1e-5)
    assert got[100].cosine is None and got[100].covariance == 0.0
    assert got[200].cosine is None and got[200].covariance is None


def test_analogy_excludes_query_words_and_needs_all_of_them(spark):
    df = spark.createDataFrame([
        (1, "king", [1.0, 0.0, 0.0]), (2, "man", [0.0, 1.0, 0.0]), (3, "woman", [0.0, 0.0, 1.0]),
        (4, "queen", [1.0, -1.0, 1.0]), (5, "king", [0.0, 5.0, 0.0]), (6, "zero", [0.0, 0.0, 0.0]),
        (7, "other", [1.0, 1.0, 1.0]),
    ], "vec_id long, word string, vector array<double>")
    best = vectors.analogy(df, ["king", "woman"], ["man"]).collect()
    assert [r.word for r in best] == ["queen"] and abs(best[0].cosine - 1.0) < 1e-12
    assert vectors.analogy(df, ["king", "missing"], ["man"]).count() == 0
