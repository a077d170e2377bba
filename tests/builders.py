"""Helpers for building small synthetic DataFrames in tests."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingmill.schema import REVIEW_SCHEMA

RATINGS_SCHEMA = "asin string, overall double, unixReviewTime bigint"
REVIEWS_SCHEMA = f"_id string, {RATINGS_SCHEMA}"

NAN = float("nan")
INFINITY = float("inf")


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Omitted fields are null."""
    return spark.createDataFrame(arrow_table(schema, rows))


def make_reviews(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build full-schema reviews with IDs starting at 0 and valid defaults that each row can override."""
    defaults = {"asin": "P", "overall": 4.0, "unixReviewTime": 0}
    return frame(
        spark,
        REVIEW_SCHEMA,
        [defaults | {"_id": str(n)} | r for n, r in enumerate(rows)],
    )


def with_task_failure(df: DataFrame) -> DataFrame:
    """Add an assertion that fails every task that computes the DataFrame."""
    return df.repartition(2).where(F.assert_true(F.spark_partition_id() < 0).isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the maximum number of rows written by any one shuffle."""

    def iter_shuffle_row_counts(node) -> Iterator[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    df.collect()
    return max(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan()), default=0
    )
