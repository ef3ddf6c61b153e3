from __future__ import annotations

import corpus
import pytest


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(corpus.rows(), corpus.SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], corpus.SCHEMA)
