"""Run snapshots: the reviews before a run time, stored as JSON Lines in one directory per run.

A past snapshot can't be rebuilt once the source collection has changed. Each attempt is therefore
written to the run's metadata directory under `_runs`, and is promoted to the snapshot directory
only when complete. The previous snapshot is archived under `_runs`, and nothing is deleted.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingmill.functions import json_values
from ratingmill.operators.selection import filter_before, without_excluded_fields
from ratingmill.run_time import format_run_label
from ratingmill.schema import EXCLUDED_FIELDS
from ratingmill.sources import documents, files
from ratingmill.sources.tables import Table, empty_frame

# Written last to mark staging as complete. Spark readers skip names starting with an underscore.
STAGED_MARKER = "_STAGED"

_SEQUENCE_GLOB = "[0-9]" * 8

# Spark's default timestamp formats only have millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", **_TIME_FORMATS}
JSON_READ_OPTIONS = {"mode": "FAILFAST", **_TIME_FORMATS}


class Journal:
    """An append-only state log for one task of a run. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def state(self) -> str | None:
        """Return the latest recorded state, or None if the journal is empty."""
        entry_paths = self._notes()
        return files.read_text(self.spark, entry_paths[-1]) if entry_paths else None

    def note(self, state: str) -> None:
        """Record a new state."""
        files.create_text(
            self.spark, f"{self.path}/{_next_sequence_number(self._notes())}", state
        )

    def _notes(self) -> list[str]:
        return files.glob(self.spark, self.path, _SEQUENCE_GLOB)


@dataclass(frozen=True)
class Snapshot:
    """A completed run snapshot containing the reviews before `cutoff`.

    `attempt` distinguishes it from the run's other snapshots. `schema` is None for raw documents.
    """

    staging: "StagingArea"
    path: str
    as_of: int
    cutoff: int
    attempt: str
    schema: StructType | None

    def read(self) -> DataFrame:
        """Read the staged records. A corrupt file fails the read instead of producing null rows.

        Raw documents are returned as a parsed `record` column plus the correctly typed rating fields.
        """
        spark = self.staging.spark
        path = files.escape_glob(self.path)
        if self.schema is None:
            parsed_df = documents.with_parsed_record(
                documents.read_json_lines(spark, path), "doc"
            )
            return documents.with_rating_fields(parsed_df.select("record"))
        return spark.read.schema(self.schema).options(**JSON_READ_OPTIONS).json(path)

    def quarantine(self, name: str = "records") -> Table:
        """Return a table for records rejected by this run's loads. It outlives the snapshot."""
        return Table(
            self.staging.spark,
            f"{self.staging.records_of(self.as_of)}/quarantine/{name}",
        )


class StagingArea:
    """The root directory for all run snapshots. Its file system should support atomic renames."""

    def __init__(self, spark: SparkSession, root: str, compression: str = "none"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compression = compression

    def folder(self, as_of: int) -> str:
        """Return the snapshot directory for a run."""
        return f"{self.root}/{format_run_label(as_of)}"

    def records_of(self, as_of: int) -> str:
        """Return the directory for a run's attempts, replaced snapshots, quarantine and journals."""
        return f"{self.root}/_runs/{format_run_label(as_of)}"

    def journal(self, as_of: int, task: str) -> Journal:
        """Return the journal for one task of a run. It outlives the snapshot."""
        task_hash = hashlib.sha256(task.encode()).hexdigest()[:16]
        return Journal(self.spark, f"{self.records_of(as_of)}/journals/{task_hash}")

    def stage(
        self, reviews_df: DataFrame, as_of: int, cutoff: int | None = None
    ) -> Snapshot:
        """Stage the reviews before `cutoff` (default `as_of`), dropping the excluded fields.

        Rows are not validated, and each input split is written to one file without a shuffle. A
        successful rerun replaces only the snapshot for its own run time, even if it has no rows.
        """
        cutoff = as_of if cutoff is None else cutoff
        staged_df = without_excluded_fields(filter_before(reviews_df, cutoff))
        writer = staged_df.write.options(
            compression=self.compression, **JSON_WRITE_OPTIONS
        )
        return self._attempt(writer.json, as_of, cutoff, staged_df.schema)

    def stage_documents(self, lines_df: DataFrame, as_of: int) -> Snapshot:
        """Like `stage`, but for raw JSON lines in the `doc` column with no declared schema.

        Non-excluded fields keep their values and types, and missing fields stay missing. A line is
        skipped unless it is a single JSON object with an integer review time before `as_of`.
        """
        record = F.col("record")
        review_time = json_values.as_integer(
            json_values.field(record, "unixReviewTime")
        )
        fields = F.map_filter(
            json_values.as_map(record), lambda key, _: ~key.isin(*EXCLUDED_FIELDS)
        )
        staged_df = (
            documents.with_parsed_record(lines_df, "doc")
            .filter(review_time < as_of)
            .select(F.to_json(fields))
        )
        writer = staged_df.write.option("compression", self.compression)
        return self._attempt(writer.text, as_of, as_of, None)

    def finished(self, as_of: int, cutoff: int | None = None) -> Snapshot | None:
        """Return the run's completed snapshot if it matches `cutoff` (default `as_of`), else None."""
        path = self._locations(format_run_label(as_of)).get(format_run_label(as_of))
        if path is None:
            return None
        manifest = json.loads(files.read_text(self.spark, f"{path}/{STAGED_MARKER}"))
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        staged_cutoff = manifest.get("cutoff", as_of)
        attempt = manifest.get("attempt", "")
        if staged_cutoff != (as_of if cutoff is None else cutoff):
            return None
        return Snapshot(self, path, as_of, staged_cutoff, attempt, schema)

    def read_all(self, schema_ddl: str) -> DataFrame:
        """Read all completed snapshots with the given schema, adding a run_label column."""
        paths = [files.escape_glob(path) for path in self._locations("*").values()]
        if not paths:
            return empty_frame(self.spark, f"run_label string, {schema_ddl}")
        records_df = (
            self.spark.read.schema(schema_ddl).options(**JSON_READ_OPTIONS).json(paths)
        )
        run_label = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
        return records_df.select(run_label.alias("run_label"), "*")

    def _attempt(
        self,
        write_fn: Callable[[str], None],
        as_of: int,
        cutoff: int,
        schema: StructType | None,
    ) -> Snapshot:
        attempts_dir = f"{self.records_of(as_of)}/attempts"
        snapshot_dir = self.folder(as_of)
        attempt = _next_sequence_number(
            files.glob(self.spark, attempts_dir, _SEQUENCE_GLOB)
        )
        temp_dir = f"{attempts_dir}/{attempt}/{format_run_label(as_of)}"
        write_fn(temp_dir)
        manifest = {
            "path": snapshot_dir,
            "as_of": as_of,
            "cutoff": cutoff,
            "attempt": attempt,
            "schema": schema and schema.jsonValue(),
        }
        files.create_text(
            self.spark, f"{temp_dir}/{STAGED_MARKER}", json.dumps(manifest)
        )
        if files.exists(self.spark, snapshot_dir):
            files.move(self.spark, snapshot_dir, f"{attempts_dir}/{attempt}/replaced")
        files.move(self.spark, temp_dir, snapshot_dir)
        return Snapshot(self, snapshot_dir, as_of, cutoff, attempt, schema)

    def _locations(self, label_glob: str) -> dict[str, str]:
        """Map each run label matching `label_glob` to the directory of its completed snapshot.

        Prefers the run's snapshot directory. Falls back to the attempt directory if staging was
        interrupted between archiving the old snapshot and promoting the new one.
        """
        paths_by_label = {}
        for pattern in (
            f"_runs/{label_glob}/attempts/*/[0-9]*/{STAGED_MARKER}",
            f"{label_glob}/{STAGED_MARKER}",
        ):
            for marker_path in files.glob(self.spark, self.root, pattern):
                path_parts = marker_path.split("/")[-1 - pattern.count("/") : -1]
                paths_by_label[path_parts[-1]] = "/".join([self.root, *path_parts])
        return paths_by_label


def _next_sequence_number(paths: list[str]) -> str:
    return f"{max((int(path.rpartition('/')[2]) for path in paths), default=0) + 1:08d}"
