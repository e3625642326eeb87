"""Panels worked out from the cube equal those over the rows, under any filter."""

import random

import pytest

from txnscope.operators import dashboard

CHOICES = [
    (None, None, None),
    (["high", "low"], None, None),
    (None, ["us-east-1"], ((2024, 1, 2), (2024, 2, 1))),
    (["none"], None, None),
]


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scored rows."""
    rng = random.Random(8)
    rows = [
        (10 ** rng.uniform(-1, 4), rng.choice((0.0, 5.0, 99.99, 100.0, round(rng.uniform(0, 100), 2))), rng.randrange(2),
         rng.choice(("low", "medium", "high")), rng.choice(("W", " W", None)), 2024, rng.randrange(1, 3), rng.randrange(1, 4),
         rng.choice(("us-east-1", "eu-west-1")))
        for _ in range(400)
    ]
    return spark.createDataFrame(
        rows, "amount double, anomaly_score double, is_anomaly int, amount_bucket string, product_code string, "
        "year int, month int, day int, region string",
    )


@pytest.mark.parametrize("choice", CHOICES)
def test_panels_from_the_cube_equal_those_from_the_rows(scored, choice):
    cube = dashboard.dashboard_cube(scored)
    kept, part = dashboard.dashboard_slice(scored, *choice), dashboard.dashboard_slice(cube, *choice)
    for name, panel in dashboard.panels_from_cube.items():
        want, got = getattr(dashboard, name)(kept), panel(part)
        assert got.columns == want.columns
        assert [tuple(r) for r in got.collect()] == [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in want.collect()
        ], name
