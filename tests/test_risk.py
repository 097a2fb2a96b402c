import itertools
import math

import pytest

from tablesmith.plans import housing


def test_scaling_is_fitted_on_training_listings(spark, sf):
    cells = housing.housing_minmax_scale(spark, sf).toPandas()
    assert (cells.restored - cells.value).abs().max() <= 1e-9 * cells.value.abs().max()
    parts = cells.groupby("listing_id").part.agg(["nunique", "first", "size"])
    assert (parts["nunique"] == 1).all() and (parts["size"] == len(housing.FEATURES)).all()
    assert (parts["first"] == "test").sum() == math.ceil(0.2 * len(parts))
    train = cells[cells.part == "train"].groupby("feature").scaled.agg(["min", "max"])
    assert (train["min"] == 0).all() and (train["max"] == 1).all()
