"""Cross-validated fuel-economy models against a plain NumPy version."""

import hashlib

import numpy as np
import pytest

from cinelytics.plans import model_selection
from cinelytics.plans.records import car_records


@pytest.fixture(scope="module")
def parsed(spark, sf01):
    return car_records(spark, sf01)[0].cache()


def _design(cars, model):
    power = cars["horsepower"].to_numpy(float) / 100
    if model == "three_feature":
        return np.column_stack([power**0, power, cars["displacement"] / 100, cars["weight"] / 1000])
    return np.column_stack([power**k for k in range(int(model[-1]) + 1)])


def test_errors_equal_plain_cross_validation(spark, sf01, parsed):
    cars = parsed.dropna().toPandas()
    mpg = cars["mpg"].to_numpy()
    fold = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in cars["line_no"]])
    found = {r["model"]: r for r in model_selection.mpg_model_selection(spark, sf01).collect()}
    assert list(found) == ["poly1", "poly2", "poly3", "three_feature", "tree"]
    for model in model_selection.LINEAR_MODELS:
        x, error = _design(cars, model), np.empty(len(cars))
        for k in range(5):
            error[fold == k] = x[fold == k] @ np.linalg.lstsq(x[fold != k], mpg[fold != k], rcond=None)[0] - mpg[fold == k]
        assert (found[model]["n"], found[model]["mse"], found[model]["mae"]) == (len(cars), pytest.approx((error**2).mean()), pytest.approx(abs(error).mean()))
    assert found["tree"]["n"] == len(cars) and found["tree"]["mse"] < mpg.var()
    assert [m for m, r in found.items() if r["chosen"]] == [min(found, key=lambda m: found[m]["mse"])]


@pytest.mark.parametrize("model", ["three_feature", "tree"])
def test_missing_mpg_is_filled_by_a_fit_on_all_records(parsed, model):
    cars, lacking = parsed.dropna(), parsed.dropna(subset=["horsepower", "name"]).where("mpg IS NULL")
    found = model_selection.predicted_mpg(cars, lacking, model).toPandas().set_index("line_no")["predicted"]
    rows = lacking.toPandas().set_index("line_no")
    assert len(rows) and set(found.index) == set(rows.index) and found.between(0, 60).all()
    if model == "three_feature":
        known = cars.toPandas()
        fit = np.linalg.lstsq(_design(known, model), known["mpg"], rcond=None)[0]
        assert found.loc[rows.index].to_numpy() == pytest.approx(_design(rows, model) @ fit)
