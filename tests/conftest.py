import pytest
from pyspark.sql import SparkSession

from tests.fleet import generate_edge_case_tables
from tests.support import append_input_rows
from watchloom.session import MAX_GROUP_ROWS_KEY, build_session, configure

# The tests run thousands of tiny stages, which cause heavy JIT compilation and allocate many short-lived objects.
JAVA_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=400m -XX:+UseParallelGC -Xmn600m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    """Return a session with a low group size limit, so that small inputs exercise the hot-key code paths."""
    session = configure(spark.newSession())
    session.conf.set(MAX_GROUP_ROWS_KEY, 24)
    return session


@pytest.fixture(scope="session")
def fleet() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def fleet_dir(spark, fleet, tmp_path_factory) -> str:
    return append_input_rows(tmp_path_factory.mktemp("fleet"), **fleet)
