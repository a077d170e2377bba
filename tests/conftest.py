import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from ratingmill.session import build_session
from ratingmill.sources.dataset import TABLE_SCHEMAS
from tests.awkward_data import write_edge_case_tables
from tests.builders import arrow_table
from tests.scale import pretending_to_be_huge

# Tuned for short jobs, which are dominated by JIT compilation and first-touch page faults.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn192m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with DST, since results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_root() -> str:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root: str) -> str:
    """Return a data directory with about 10,000 reviews."""
    return f"{samples_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of small tables dominated by edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: no broadcasts, salted keys and many partitions."""
    with pretending_to_be_huge(spark):
        yield
