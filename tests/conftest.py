import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hiretide.session import configure_session
from hiretide.sources.workspace import Workspace
from tests.building import MarketBuilder, make_df

JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # Tests run many short jobs, so favor fast JIT compilation over peak performance.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def market(spark):
    return MarketBuilder(spark)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression on strings in column `x`, in input order."""

    def evaluate_expression(expression, values):
        df = make_df(spark, "n INT, x STRING", enumerate(values)).repartition(2)
        return [
            result
            for _, result in df.selectExpr("n", expression).orderBy("n").collect()
        ]

    return evaluate_expression
