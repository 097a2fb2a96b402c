"""As-of joins against a search of all pairs."""

import random

from tablesmith.operators.asof import asof_join


def test_latest_earlier_row(spark):
    draw = random.Random(4)
    left = [(i, draw.choice("ab"), draw.choice([None, *range(30)])) for i in range(80)] + [(99, None, 5)]
    right = [(draw.choice("abc"), draw.choice([None, *range(30)]), f"r{i}") for i in range(60)] + [(None, 4, "null key")]

    def latest(key, at):
        found = [(t, name) for k, t, name in right if k == key and t is not None and at is not None and t <= at]
        return max(found, default=(None, None))

    got = asof_join(spark.createDataFrame(left, "id int, k string, at int"), spark.createDataFrame(right, "k string, seen int, name string"),
                    ["k"], "at", "seen", ["name"])
    assert got.columns == ["id", "k", "at", "seen", "name"]
    assert {tuple(r) for r in got.collect()} == {(i, k, at, *latest(k, at)) for i, k, at in left}
