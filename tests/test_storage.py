import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratingmill.settings import BROADCAST_BYTES
from ratingmill.sources import files, scratch
from ratingmill.sources.dataset import read_collection
from ratingmill.sources.named_tables import CatalogTable, ConnectorTable
from ratingmill.sources.snapshots import STAGED_MARKER, StagingArea
from ratingmill.sources.tables import KeyedTable, Table
from tests.builders import INFINITY, NAN, RATINGS_SCHEMA, with_task_failure, frame
from tests.comparison import assert_rows, assert_same_frames

KEY_VALUE_SCHEMA = "key string, value bigint"


def make_key_value_df(spark, **values):
    return frame(spark, KEY_VALUE_SCHEMA, values.items())


def get_data_dir(stored):
    return Path(urlparse(stored.frame.inputFiles()[0]).path).parent


def test_store_writes_to_shared_dir_and_collects_metrics(spark):
    stored = scratch.store(
        make_key_value_df(spark, a=1, longest=2), {"total": F.sum("value")}
    )
    assert get_data_dir(stored).is_relative_to(
        urlparse(scratch.shared_folder(spark)).path
    )
    assert (stored.rows, stored.row_bytes, stored.metrics) == (2, 24 + 7, {"total": 3})
    assert stored.fits_broadcast


def test_few_wide_rows_exceed_broadcast_threshold(spark):
    wide_df = spark.range(3).select(
        F.repeat(F.lit("x"), BROADCAST_BYTES.default // 2).alias("text")
    )
    assert not scratch.store(wide_df).fits_broadcast


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_stored = scratch.store(make_key_value_df(spark, a=1))
    with scratch.scratch_scope(spark):
        inner_dir = get_data_dir(scratch.store(outer_stored.frame))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert get_data_dir(outer_stored).exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)


@pytest.fixture(params=["folder", "catalog", "connector"])
def destination(request, spark, tmp_path):
    path = str(tmp_path / "table")
    return {
        "folder": Table(spark, path),
        "catalog": CatalogTable(spark, "default.published", path),
        "connector": ConnectorTable(spark, path, "orc"),
    }[request.param]


def test_replace_overwrites_all_rows_atomically(spark, destination):
    destination.replace(make_key_value_df(spark, a=1, b=2))
    with pytest.raises(PySparkException):
        destination.replace(with_task_failure(make_key_value_df(spark, c=3)))
    assert_rows(destination.read(), [("a", 1), ("b", 2)])
    destination.replace(make_key_value_df(spark, d=4))
    assert_rows(destination.read(), [("d", 4)])


@pytest.mark.parametrize("kind", ["TABLE", "VIEW"])
def test_replace_backs_up_externally_created_table_or_view(spark, tmp_path, kind):
    name = f"default.foreign_{kind.lower()}"
    spark.sql(f"CREATE {kind} {name} AS SELECT 'old' AS other")
    destination = CatalogTable(spark, name, str(tmp_path / "it's here"))
    with pytest.raises(PySparkException):
        destination.replace(with_task_failure(make_key_value_df(spark, a=1)))
    assert_rows(spark.table(name), [("old",)])

    for value in (1, 2):
        destination.replace(make_key_value_df(spark, a=value))
        assert_rows(spark.newSession().table(name), [("a", value)])
    (backup,) = spark.catalog.listTables(pattern=f"foreign_{kind.lower()}_replaced_*")
    assert_rows(spark.table(backup.name), [("old",)])


def test_paths_are_not_treated_as_glob_patterns(spark, tmp_path):
    root = tmp_path / "lake[1] {a,b}*?"
    Table(spark, f"{root}/table").replace(make_key_value_df(spark, a=1))
    assert_rows(Table(spark, f"{root}/table").read(), [("a", 1)])
    staging = StagingArea(spark, f"{root}/staging")
    staging.stage(frame(spark, RATINGS_SCHEMA, [("A", 1.0, 0)]), 1)
    assert_rows(staging.finished(1).read(), [("A", 1.0, 0)])
    assert_rows(staging.read_all("asin string"), [("19700101T000001", "A")])


def test_superseded_lists_old_and_failed_writes_but_not_in_progress_writes(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    assert table.superseded() == []
    table.replace(make_key_value_df(spark, a=1))
    (tmp_path / "00000002.whole").mkdir()
    table.replace(make_key_value_df(spark, a=3))
    (tmp_path / "00000004.whole").mkdir()
    assert [Path(version_dir).stem for version_dir in table.superseded()] == [
        "00000001",
        "00000002",
    ]


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert_rows(Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id, value in (("monday", 1), ("tuesday", 2), ("monday", 3)):
        Table(spark, str(tmp_path)).append(make_key_value_df(spark, a=value), batch_id)
    table = Table(spark, str(tmp_path))
    assert_rows(table.read(), [("a", 1), ("a", 2)])
    with pytest.raises(ValueError, match="delivery"):
        table.append(make_key_value_df(spark, a=4), "../elsewhere")


def test_keyed_table_merges_deltas_on_read_and_compacts_them(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1))
    initial_df = table.read()
    table.upsert(
        make_key_value_df(spark, a=2, d=2), removed=make_key_value_df(spark, a=0, b=0)
    )
    table.upsert(make_key_value_df(spark, b=3), removed=make_key_value_df(spark, d=0))
    assert_rows(table.read(), [("a", 2), ("b", 3), ("c", 1)])
    assert_rows(
        table.read(scratch.store(make_key_value_df(spark, a=0, d=0).select("key"))),
        [("a", 2)],
    )
    assert table.superseded() == []

    table.upsert(make_key_value_df(spark, c=4))
    assert len(table.superseded()) == 4
    assert_rows(
        KeyedTable(spark, str(tmp_path), ["key"]).read(), [("a", 2), ("b", 3), ("c", 4)]
    )
    assert_rows(initial_df, [("a", 1), ("b", 1), ("c", 1)])


def test_small_deltas_are_compacted_without_rewriting_base_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    table.replace(
        spark.range(20_000).selectExpr(
            "concat('k', id) AS key", "xxhash64(id) AS value"
        )
    )
    for n in range(6):
        table.upsert(
            make_key_value_df(spark, k99=n),
            removed=make_key_value_df(spark, **{f"k{n}": 0}),
        )
        assert len(table.current()) <= 3
    assert table.current()[0].number == 1
    assert table.read().count() == 20_000 - 6
    assert_rows(table.read().filter("key IN ('k0', 'k5', 'k99')"), [("k99", 5)])


def test_compaction_bounds_active_versions_across_many_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), max_changes=8)
    single_row_df = spark.range(1, numPartitions=1)
    for n in range(50):
        table.append(single_row_df, f"batch-{n}")
        table.compact()
        assert len(table.current()) <= 8
    assert table.read().count() == 50


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_snapshot_round_trip_preserves_values_and_unknown_fields(
    spark, tmp_path, compression
):
    schema = f"{RATINGS_SCHEMA}, style struct<platform: string>, image array<string>, seen timestamp"
    timestamp = datetime(2024, 4, 1, 0, 0, 0, 123_456, UTC)
    expected_df = frame(
        spark,
        schema,
        [
            ("007 ", NAN, -1, None, None, timestamp),
            ("", -INFINITY, 0, {"platform": None}, [], None),
            (None, 0.1, 99, {"platform": 'Né"\n'}, ["b", None, "a"], None),
        ],
    )
    excluded_df = frame(spark, schema, [("A", 1.0, 100), ("A", 1.0, None)])
    source_df = expected_df.union(excluded_df).withColumn("summary", F.lit("left out"))
    staging = StagingArea(spark, str(tmp_path), compression)
    assert staging.stage(source_df, 100).path == f"{tmp_path}/19700101T000140"
    assert_same_frames(staging.finished(100).read(), expected_df)


def test_snapshot_is_written_as_json_lines_with_explicit_nulls(spark, tmp_path):
    snapshot = StagingArea(spark, str(tmp_path)).stage(
        frame(spark, RATINGS_SCHEMA, [(None, 4.0, 1)]), 2
    )
    lines = "".join(
        part.read_text() for part in Path(snapshot.path).glob("*.json")
    ).splitlines()
    assert list(map(json.loads, lines)) == [
        {"asin": None, "overall": 4.0, "unixReviewTime": 1}
    ]


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path))
    assert_rows(staging.read_all("asin string"), [])
    reviews_df = frame(spark, RATINGS_SCHEMA, [("A", 1.0, 0), ("B", 1.0, 0)])
    for as_of in (1, 2, 3, 4):
        staging.stage(reviews_df, as_of)
    staging.stage(reviews_df.filter("asin = 'A'"), 2)
    assert_rows(staging.stage(reviews_df.limit(0), 3).read(), [])
    Path(staging.folder(4), STAGED_MARKER).unlink()
    assert staging.finished(4) is None
    assert_rows(
        staging.read_all("asin string"),
        [("19700101T000001", "A"), ("19700101T000001", "B"), ("19700101T000002", "A")],
    )


def test_failed_rerun_preserves_committed_snapshot(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path))
    old_df = frame(spark, RATINGS_SCHEMA, [("old", 1.0, 0)])
    staging.stage(old_df, 1)
    for as_of in (1, 2):
        with pytest.raises(PySparkException):
            staging.stage(old_df.union(with_task_failure(old_df)), as_of)
    assert_rows(spark.read.json(staging.folder(1)), [("old", 1.0, 0)])
    assert staging.finished(2) is None
    staging.stage(frame(spark, RATINGS_SCHEMA, [("new", 1.0, 0)]), 1)
    assert_rows(staging.read_all("asin string"), [("19700101T000001", "new")])


def test_snapshot_is_recovered_when_rerun_crashes_between_moves(
    spark, tmp_path, monkeypatch
):
    staging = StagingArea(spark, str(tmp_path))
    original_move = files.move

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    staging.stage(frame(spark, RATINGS_SCHEMA, [("old", 1.0, 0)]), 1)
    monkeypatch.setattr(files, "move", move_then_fail)
    with pytest.raises(InterruptedError):
        staging.stage(frame(spark, RATINGS_SCHEMA, [("new", 1.0, 0)]), 1)
    assert_rows(staging.finished(1).read(), [("new", 1.0, 0)])
    assert_rows(staging.read_all("asin string"), [("19700101T000001", "new")])


def test_read_collection_supports_schema_inference(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        '[\n{"asin": "A"},\n{"style": {"format": "disc"}}\n]'
    )
    reviews_df = read_collection(
        spark, str(tmp_path), "json", {"multiLine": "true"}, declared=None
    )
    assert_rows(
        reviews_df.select("asin", "style.format"), [("A", None), (None, "disc")]
    )
