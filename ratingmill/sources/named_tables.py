"""Catalog and connector destinations that consumers can read without this library."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ratingmill.sources.scratch import scratch_scope, store
from ratingmill.sources.tables import Table

# Table property marking a catalog table whose location points to a Table version.
_VERSIONED_PROPERTY = "ratingmill.versioned"


class CatalogTable:
    """A catalog table that SQL users query by name, optionally qualified with a database.

    This is an external Parquet table whose location is atomically switched to each new version
    under `path`. A view, a table created outside this library or a table with a different schema
    can't be switched. It is renamed to `<name>_replaced_<suffix>` after the new rows are written,
    and is never dropped.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self._table = Table(spark, path)

    def replace(self, df: DataFrame) -> None:
        """Create the table or overwrite its data and schema. A failure leaves it unchanged."""
        self._table.replace(df)
        version_path = self._table.versions()[-1].path
        name = _quote_identifier(self.name)
        location = version_path.replace("\\", "\\\\").replace("'", "\\'")
        if not self.spark.catalog.tableExists(name):
            self._create(location)
        elif self._is_own() and self.read().dtypes == df.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(name).tableType == "VIEW"
                else "TABLE"
            )
            backup_name = _quote_identifier(
                f"{self.name}_replaced_{uuid.uuid4().hex[:8]}"
            )
            self.spark.sql(f"ALTER {object_type} {name} RENAME TO {backup_name}")
            try:
                self._create(location)
            except Exception:
                self.spark.sql(f"ALTER {object_type} {backup_name} RENAME TO {name}")
                raise

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(_quote_identifier(self.name))

    def _create(self, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {_quote_identifier(self.name)} USING parquet LOCATION '{location}' "
            f"TBLPROPERTIES ('{_VERSIONED_PROPERTY}' = 'true')"
        )

    def _is_own(self) -> bool:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {_quote_identifier(self.name)}"
        ).collect()
        return _VERSIONED_PROPERTY in dict(properties)


class ConnectorTable:
    """A table accessed through a Spark connector, such as a warehouse or another file format.

    The rows are fully materialized before the connector is called, so bad data can't leave the
    table truncated. Whether the overwrite itself is atomic depends on the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        sink_format: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.sink_format = sink_format
        self.options = dict(options or {})

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table through the connector."""
        with scratch_scope(self.spark):
            writer = (
                store(df).frame.write.format(self.sink_format).options(**self.options)
            )
            writer.save(self.name, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the table through the connector."""
        return (
            self.spark.read.format(self.sink_format)
            .options(**self.options)
            .load(self.name)
        )


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
