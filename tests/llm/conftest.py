"""Spark settings for the training-data operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})
