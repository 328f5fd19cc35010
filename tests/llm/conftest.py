import os

import pytest


@pytest.fixture(autouse=True)
def workers_find_the_library(spark):
    """Python workers import the library from the folder that the tests run in."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root
