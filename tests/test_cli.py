"""End-to-end tests for each CLI command, from arguments to output table. All input is synthetic."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from ratingmill import cli
from ratingmill.plans.queries import stage_snapshot
from ratingmill.sources.dataset import TABLE_SCHEMAS
from ratingmill.sources.tables import KeyedTable, Table
from tests.builders import arrow_table
from tests.comparison import assert_rows

DOCUMENT = {"asin": "A", "overall": 4, "unixReviewTime": 1}


def utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


TABLES = {
    "game_reviews": [
        ("a", "A", 5, 1),
        ("b", "A", 2, 3),
        ("c", "B", 4, 2),
        ("d", "B", 1, 9),
    ],
    "review_arrivals": [
        dict(DOCUMENT, _id="e", asin="C", reviewerID="R", stored_at=utc_datetime(5))
    ],
    "review_edits": [
        (1, utc_datetime(6), "delete", "a"),
        (2, utc_datetime(6), "replace", "e", "C", 1.0, 1),
    ],
    "review_documents": [(1, "export", json.dumps(DOCUMENT)), (2, "export", "")],
    "job_runs": [
        (1, "first_load", "manual", utc_datetime(9)),
        (2, "daily_refresh", "manual", utc_datetime(1)),
    ],
}
PUBLISHED_ROWS = [(1, 3.5, 5, 3, 1), (1, 3.5, 2, 3, 1), (2, 4.0, 4, 2, 2)]
SOURCE_ARG = "--source=~/game_reviews"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a temporary directory containing the input tables."""
    for name, rows in TABLES.items():
        (tmp_path / name).mkdir()
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[name], rows), tmp_path / name / "rows.parquet"
        )

    def run_command(command):
        return cli.main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
        )

    return run_command


@pytest.fixture
def output(spark, tmp_path):
    """Return a reader for tables in the temporary directory (~), using KeyedTable if given keys."""

    def read_table(*keys, folder="out"):
        path = str(tmp_path / folder)
        return (KeyedTable(spark, path, keys) if keys else Table(spark, path)).read()

    return read_table


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.mark.parametrize(
    "line",
    [
        "unknown_job",
        "first_load --as-of=0 --staging=x",
        "stage --as-of=soon --staging=x",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())


def test_load_reports_staged_rows_and_exits_nonzero_on_empty_snapshot(
    run, output, capsys
):
    load_command = (
        f"daily_refresh {SOURCE_ARG} --staging=~/staging --destination=~/out --limit=2"
    )
    assert run(f"{load_command} --as-of=1970-01-01T00:00:09") == 0
    assert read_json_output(capsys)[0]["staged_rows"] == 3
    assert run(f"{load_command} --as-of=0") == 1
    assert_rows(output(), [(2, 4.0, 4, 2, 2), (1, 3.5, 2, 3, 1)])


def test_load_supports_other_source_and_sink_formats(spark, run, tmp_path):
    (tmp_path / "export.json").write_text(json.dumps([DOCUMENT], indent=2))
    source_args = (
        "--source=~/export.json --source-format=json --source-option=multiLine=true"
    )
    sink_args = "--destination=~/out --sink-format=csv --sink-option=sep=;"
    assert (
        run(f"first_load --as-of=9 --staging=~/staging {source_args} {sink_args}") == 0
    )
    assert_rows(spark.read.text(str(tmp_path / "out")), [("1;4.0;4;1;1",)])


def test_stage_and_publish_run_as_separate_tasks(run, output, capsys):
    publish_command = (
        "publish --as-of=9 --staging=~/staging --destination=~/out --resume"
    )
    assert run(publish_command) == 1
    assert run(f"stage --as-of=9 --staging=~/staging {SOURCE_ARG}") == 0
    assert run(publish_command) == run(publish_command) == 0
    stage_result, publish_result, rerun_result = read_json_output(capsys)
    assert stage_result["snapshot"].endswith("/staging/19700101T000009")
    assert (publish_result["staged_rows"], rerun_result) == (
        3,
        {"already_published": True},
    )
    assert_rows(output(), PUBLISHED_ROWS)


def test_snapshot_includes_fields_added_by_schema_evolution(spark, run, tmp_path):
    evolved_schema = "unixReviewTime bigint, helpful int, shop struct<name: string>, style struct<age: int>"
    rows = arrow_table(evolved_schema, [(4, 7, {"name": "corner"}, {"age": 12})])
    pq.write_table(rows, tmp_path / "game_reviews" / "year.parquet")
    (tmp_path / "game_reviews.parquet").symlink_to(tmp_path / "game_reviews")
    assert run(f"stage --as-of=9 --staging=~/staging {SOURCE_ARG}") == 0
    cli_snapshot_df = spark.read.json(str(tmp_path / "staging" / "19700101T000009"))
    for snapshot_df in (cli_snapshot_df, stage_snapshot(spark, str(tmp_path), 9)):
        selected_df = snapshot_df.select("asin", "helpful", "shop.name", "style.age")
        recent_df = selected_df.filter("unixReviewTime > 2")
        assert_rows(recent_df, [("A", None, None, None), (None, 7, "corner", 12)])


def test_failed_job_fails_command_without_blocking_other_job(run, output):
    job_args = "--job=daily_refresh=~/best --job=first_load=~/out"
    assert (
        run(
            f"run_latest --job-runs=~/job_runs --staging=~/staging {SOURCE_ARG} {job_args}"
        )
        == 1
    )
    assert_rows(output(), PUBLISHED_ROWS)


def test_loads_raw_json_lines_and_arrays(run, output, tmp_path):
    (tmp_path / "lines.json").write_text(json.dumps(DOCUMENT))
    (tmp_path / "19700101T000009").mkdir()
    (tmp_path / "19700101T000009" / "array.json").write_text(json.dumps([DOCUMENT] * 2))
    common_args = "--as-of=9 --destination=~/out --quarantine=~/refused"
    run(f"load_documents --export=~/lines.json --staging=~/staging {common_args}")
    assert_rows(output(), [(1, 4.0, 4, 1, 1)])
    run(f"publish_arrays --staging=~ {common_args}")
    assert_rows(output(), [(1, 4.0, 4, 1, 1)] * 2)
    run("stage_documents --export=~/lines.json --staging=~/raw --as-of=9")
    run("publish --staging=~/raw --as-of=9 --destination=~/out")
    assert_rows(output(), [(1, 4.0, 4, 1, 1)])


def test_merge_commands_are_idempotent(run, output):
    arrival_args = "--arrivals=~/review_arrivals --delivery=monday"
    for _ in range(2):
        run(
            f"merge_arrivals {SOURCE_ARG} {arrival_args} --as-of=9 --destination=~/summary"
        )
        run(f"merge_edits {SOURCE_ARG} --edits=~/review_edits --destination=~/out")
    totals = output("asin", folder="summary/totals")
    assert_rows(totals.select("asin", "review_count"), [("A", 2), ("B", 1), ("C", 1)])
    assert_rows(output("_id").filter("NOT deleted").select("_id"), zip("bcde"))


def test_maintenance_commands_produce_expected_output(
    spark, run, output, tmp_path, capsys
):
    run(f"register_games {SOURCE_ARG} --as-of=2 --destination=~/ids")
    run(f"backfill {SOURCE_ARG} --runs 9 2 9 --destination=~/runs")
    run(f"archive {SOURCE_ARG} --as-of=9 --origin=collection --destination=~/months")
    run(f"clean {SOURCE_ARG} --destination=~/out --quarantine=~/refused")
    backfill_df, archive_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("runs", "months")
    )
    assert read_json_output(capsys) == [{"new_products": 1}]
    assert_rows(backfill_df.select("as_of", "asin"), [(2, "A"), (9, "A"), (9, "B")])
    assert_rows(
        archive_df.groupBy("review_month").count(), [("1970-01", 3), ("undated", 1)]
    )
    assert output().count() == 4


@pytest.mark.parametrize(
    ("stream", "keys", "expected"),
    [
        ("product_summary --as-of=9", ["asin"], {"avg_note": [3.5, 4.0]}),
        ("daily_ratings --as-of=9", ["asin", "review_day"], {"asin": ["C"]}),
        (f"top_products --as-of=9 {SOURCE_ARG}", [], {"asin": ["A", "B", "C"]}),
        (f"enrich_arrivals --as-of=9 {SOURCE_ARG}", [], {"user_note": [4]}),
        ("document_intake --files-per-batch=1", [], {"line_id": [1]}),
        ("latest_edits", ["_id"], {"deleted": [True, False]}),
        ("quick_edits", [], {"edit_id": [2]}),
        ("reviewer_sittings", ["reviewerID", "first_at"], {"reviewerID": ["R"]}),
    ],
)
def test_stream_populates_destination_table(run, output, stream, keys, expected):
    run(
        f"stream {stream} --inbox=~ --checkpoint=~/saved --destination=~/out --state-partitions=1"
    )
    assert_rows(output(*keys).select(*expected), zip(*expected.values()))


def test_keyed_table_export_requires_key_columns(spark, run, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "out"), ["id"])
    for version in ("old", "new"):
        table.upsert(spark.range(1).selectExpr("id", f"'{version}' AS version"))
    export_command = "export ~/out --destination=~/copy --sink-format=orc"
    with pytest.raises(ValueError, match="updated by key"):
        run(export_command)
    run(f"{export_command} --key id")
    assert_rows(spark.read.orc(str(tmp_path / "copy")), [(0, "new")])


def test_superseded_folders_are_listed(run, capsys):
    for _ in range(2):
        run(
            f"first_load {SOURCE_ARG} --as-of=9 --staging=~/staging --destination=~/out"
        )
    run("superseded ~/out")
    (folder,) = read_json_output(capsys)[-1]["superseded"]
    assert folder.endswith("/out/00000001.whole")


def test_inspect_product_handles_existing_and_missing_products(run, capsys):
    for asin, expected in (
        ("A", [(1, 2, "b"), (2, 2, "a")]),
        ("nothing", [(1, 0, None)]),
    ):
        run(f"inspect_product {asin} {SOURCE_ARG} --show=3")
        assert [
            (r["sample_no"], r["review_count"], r["_id"])
            for r in read_json_output(capsys)
        ] == expected


def test_query_accepts_as_of_and_asin_arguments(run, output, awkward_dir):
    path_args = f"--data={awkward_dir} --destination=~/out"
    run(f"query top_products {path_args}")
    assert output().count() == 15
    run(f"query top_products {path_args} --as-of=1")
    assert_rows(output().select("asin"), [("HUGE",), ("OLD",)])
    run(f"query product_lookup {path_args} --asin=OLD")
    assert output().count() == 2
