"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ratingmill.sources.documents import ALLOW_DUPLICATE_KEYS_CONF

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Recording the Python call site of each column expression costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session.

    By default, master, memory and shuffle partitions are left to spark-submit.
    """
    builder = SparkSession.builder.appName("ratingmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
