"""Tests for raw JSON ingestion. The inputs are synthetic, and many are deliberately malformed."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratingmill.plans import raw_loads
from ratingmill.plans.loads import EmptySnapshotError
from ratingmill.reports.audits import profile_document_fields
from ratingmill.settings import holding
from ratingmill.sources import documents
from ratingmill.sources.scratch import store
from ratingmill.sources.snapshots import StagingArea
from ratingmill.sources.tables import Table
from tests.builders import frame, get_physical_plan
from tests.comparison import assert_rows


def make_review_json(asin='"A"', overall="4", time="1", more=""):
    return f'{{"asin": {asin}, "overall": {overall}, "unixReviewTime": {time}{more}}}'


DOCUMENTS_BY_STATUS = {
    "accepted": [
        make_review_json(),
        f" \t{make_review_json()}\r",
        make_review_json(asin='""', overall="-45e-1", time="-0"),
        make_review_json(overall="1" + "0" * 45, time="9223372036854775807"),
        make_review_json(
            asin="7", more=', "asin": "the last counts", "x": {"y": 1, "y": 2}'
        ),
        make_review_json(more=', "ASIN": 1, "style": "disc", "n": 1e999'),
    ],
    "malformed": [
        "",
        "plain text",
        "null",
        "7",
        json.dumps(make_review_json()),
        f"[{make_review_json()}]",
        make_review_json()[:-1],
        make_review_json() + " x",
        make_review_json() + make_review_json(),
        f"{make_review_json()}, {make_review_json()}",
        make_review_json() + "]",
        make_review_json(more=","),
        make_review_json(more=" /* note */"),
        make_review_json(asin="'A'"),
        make_review_json(asin='"raw\ttab"'),
        make_review_json(asin=r'"\q"'),
        make_review_json(overall="NaN"),
        make_review_json(overall="+4"),
        make_review_json(time="01"),
    ],
    "bad_time": [
        "{}",
        *(
            make_review_json(time=t)
            for t in ('"1"', "1.0", "1e3", "null", "true", 2**63)
        ),
    ],
    "bad_key": [
        make_review_json(asin=asin, overall="null")
        for asin in ("42", '["A"]', "{}", "null")
    ],
    "bad_rating": [
        make_review_json(overall=o)
        for o in ('"4"', '"NaN"', "1e999", "true", "[4]", "null")
    ],
}


def test_validation_assigns_first_matching_status(spark):
    expected = [
        (doc, status) for status, docs in DOCUMENTS_BY_STATUS.items() for doc in docs
    ]
    lines = frame(spark, "line string", expected).selectExpr("line", "line AS doc")
    assert_rows(documents.validate_documents(lines).select("line", "status"), expected)


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    (tmp_path / "export.jsonl").write_text(make_review_json())
    lines = documents.read_json_lines(spark, str(tmp_path))
    accepted_df = documents.accepted_reviews(documents.validate_documents(lines))
    assert (
        get_physical_plan(accepted_df.filter("unixReviewTime < 5")).count("from_json")
        == 1
    )


def test_document_load_quarantines_invalid_lines_and_stages_extra_fields(
    spark, tmp_path
):
    truncated_doc = make_review_json()[:20]
    bad_key_doc = make_review_json(asin="42")
    lines = [
        make_review_json(
            asin=r'"A"', overall="4.5", more=', "summary": "x", "vote": 3, "tags": [1]'
        ),
        truncated_doc,
        make_review_json(overall="2", time="7"),
        bad_key_doc,
        make_review_json(time="10"),
    ]
    (tmp_path / "export.jsonl").write_text("\n".join(lines))
    staging = StagingArea(spark, str(tmp_path / "staging"))
    destination, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("table", "quarantine")
    )
    export_df = documents.read_json_lines(spark, str(tmp_path / "export.jsonl"))
    raw_loads.load_documents(export_df, staging, destination, quarantine, as_of=10)

    assert_rows(destination.read(), [(1, 3.25, 4, 7, 1), (1, 3.25, 2, 7, 1)])
    assert_rows(
        quarantine.read().drop("file_name"),
        [(truncated_doc, "malformed"), (bad_key_doc, "bad_key")],
    )
    (part_file,) = Path(staging.folder(10)).glob("*.json")
    first_record = json.loads(part_file.read_text().splitlines()[0])
    assert (first_record["vote"], first_record["extra"], "summary" in first_record) == (
        3,
        {"tags": [1]},
        False,
    )


def test_array_load_reads_whole_files_from_requested_run_only(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    contents_by_run = {
        5: [
            f'[{make_review_json(time="9")}, 7, {json.dumps(make_review_json())}, {make_review_json(overall="null")}]',
            json.dumps([json.loads(make_review_json(asin='"B"'))], indent=2),
            "[]",
            f"[{make_review_json()}, {make_review_json()}",
        ],
        6: ["[]"],
    }
    for as_of, file_contents in contents_by_run.items():
        Path(staging.folder(as_of)).mkdir(parents=True)
        for index, content in enumerate(file_contents):
            Path(staging.folder(as_of), f"{index}.json").write_text(content)
    destination = Table(spark, str(tmp_path / "table"))
    report_dir = str(tmp_path / "report")

    result = raw_loads.publish_arrays(staging, 5, destination, report_dir)
    assert (result.unreadable_files, result.validation.invalid_rows) == (1, 1)
    assert (
        Table(spark, f"{report_dir}/unreadable_files")
        .read()
        .first()
        .file_name.endswith("/3.json")
    )
    assert (
        Table(spark, f"{report_dir}/invalid_records").read().first().reasons
        == "missing_rating"
    )
    with pytest.raises(EmptySnapshotError):
        raw_loads.publish_arrays(staging, 6, destination, report_dir)
    assert_rows(destination.read(), [(1, 4.0, 4, 9, 9), (2, 4.0, 4, 1, 1)])


def load_arrays(spark, base_dir, file_contents):
    staging = StagingArea(spark, f"{base_dir}/staging")
    destination = Table(spark, f"{base_dir}/table")
    Path(staging.folder(0)).mkdir(parents=True)
    for index, content in enumerate(file_contents):
        Path(staging.folder(0), f"{index}.json").write_text(content)
    return (
        raw_loads.publish_arrays(staging, 0, destination, f"{base_dir}/report"),
        destination.read(),
    )


@pytest.mark.parametrize(
    ("padding", "own_cost", "expected"), [(0, None, 2), (2**18, None, 4), (0, "1m", 10)]
)
def test_array_files_are_packed_into_partitions_by_size(
    spark, tmp_path, monkeypatch, padding, own_cost, expected
):
    partition_counts = []
    open_cost_key = "spark.sql.files.openCostInBytes"

    def store_spy(parsed_df, metrics):
        partition_counts.append(parsed_df.rdd.getNumPartitions())
        return store(parsed_df, metrics)

    monkeypatch.setattr(raw_loads, "store", store_spy)
    conf_overrides = {open_cost_key: own_cost} if own_cost else {}
    with holding(spark, {"spark.sql.files.maxPartitionBytes": "4m", **conf_overrides}):
        _, published_df = load_arrays(
            spark, tmp_path, [f"[{make_review_json()}]" + " " * padding] * 40
        )
        assert spark.conf.get(open_cost_key, None) == own_cost
    assert (partition_counts, published_df.count()) == ([expected], 40)


def test_malformed_empty_and_duplicate_files_in_one_partition_are_validated_independently(
    spark, tmp_path
):
    unreadable_contents = [
        "\n",
        "null",
        f"[{make_review_json()},",
        f"{make_review_json()}]",
    ]
    invalid_json = f"[{make_review_json(asin='null')}, {make_review_json(time='null')}, {{}}, null]"
    duplicate_json = f"[{make_review_json()}, {make_review_json()}, {make_review_json(overall='1', time='7')}]"
    file_contents = [
        *unreadable_contents,
        "",
        "[]",
        invalid_json,
        duplicate_json,
        duplicate_json,
    ]
    result, published_df = load_arrays(spark, tmp_path, file_contents)

    assert_rows(published_df, [(1, 3.0, 4, 7, 1)] * 4 + [(1, 3.0, 1, 7, 1)] * 2)
    assert (result.validation.staged_rows, result.validation.invalid_rows) == (9, 3)
    reported_files = (
        Table(spark, f"{tmp_path}/report/unreadable_files").read().collect()
    )
    assert sorted(Path(row.file_name).stem for row in reported_files) == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_ragged_load_preserves_all_values(spark, tmp_path):
    records = [
        {"asin": "007", "n": 1, "mixed": 12, "never": None, "a b": {}},
        {"Asin": True, "n": None, "mixed": "12", "a.b": 0.5},
    ]
    parsed_df = documents.array_records(
        frame(spark, "body string", [(json.dumps(records),)])
    )
    table = Table(spark, str(tmp_path))
    column_by_field = raw_loads.load_ragged_records(parsed_df, table)
    field_names = ("asin", "Asin", "n", "mixed", "never", "a b", "a.b")
    assert_rows(
        table.read().select(*(column_by_field[name] for name in field_names)),
        [
            ("007", None, 1, "12", None, "{}", None),
            (None, True, None, '"12"', None, None, 0.5),
        ],
    )


def test_ragged_load_supports_very_wide_schemas(spark, tmp_path):
    records = [
        {f"field{n}": n for n in range(start, 10_001, 50)} for start in range(50)
    ]
    parsed_df = documents.array_records(
        frame(spark, "body string", [(json.dumps(records),)])
    )
    assert (
        len(raw_loads.load_ragged_records(parsed_df, Table(spark, str(tmp_path))))
        == 10_001
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert pq.read_table(parquet_file, columns=["field10000"])[
        0
    ].drop_null().to_pylist() == [10_000]


def test_stage_documents_preserves_arbitrary_fields(spark, tmp_path):
    deeply_nested = [[[[[{"summary": None}]]]]]
    expected_docs = [
        {
            "unixReviewTime": 1,
            "Summary": "é\n",
            "asin": 7,
            "style": {},
            "new": deeply_nested,
        },
        {"unixReviewTime": -1, "asin": ["7", True, 0.5, []], "style": None},
    ]
    skipped_lines = [
        '{"unixReviewTime": 2}',
        '{"unixReviewTime": "1"}',
        '{"unixReviewTime": 1',
        "[]",
    ]
    lines = [
        *skipped_lines,
        *(
            json.dumps(doc | {"summary": "", "_id": 1}, indent=1)
            for doc in expected_docs
        ),
    ]
    staging = StagingArea(spark, str(tmp_path))
    snapshot_dir = Path(
        staging.stage_documents(frame(spark, "doc string", zip(lines)), 2).path
    )
    staged_lines = "".join(
        part_file.read_text() for part_file in sorted(snapshot_dir.glob("part-*"))
    ).splitlines()
    assert list(map(json.loads, staged_lines)) == expected_docs
    flattened_df = documents.flatten_records(staging.finished(2).read())
    assert_rows(
        flattened_df.filter("path LIKE '%.%'").select("path", "kind"),
        [
            ("new.0.0.0.0.0.summary", "null"),
            ("asin.0", "string"),
            ("asin.1", "boolean"),
            ("asin.2", "float"),
            ("asin.3", "array"),
        ],
    )


def test_field_profile_matches_recursive_traversal(spark):
    docs = [
        '{"a": {"b": 1}, "a.b": 2, "": {"": null}}',
        '{"a": {"b": "x"}, "a.b": 2.0, "A": [{"hidden": 1}]}',
        '{"a": 1, "a": {"b": {"c": {"d": {"e": true}}}}}',
        '{"big": 123456789012345678901234567890123456789012, "12345678901234567890123": 1e2}',
        '{"big": 12345678901234567890123.0}',
        '{"price": {"net": 2.0, "tax": {"rate": 10.00, "sum": 1e999}}}',
        '{"price": {"net": 2, "tax": {"rate": 10, "sum": -0.0}}}',
        "{}",
        "{}",
    ]
    type_names = {
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        dict: "object",
    }
    type_names |= {list: "array", type(None): "null"}

    def iter_fields(value, prefix):
        for name, child in value.items():
            yield prefix + name, type_names[type(child)]
            if isinstance(child, dict):
                yield from iter_fields(child, f"{prefix}{name}.")

    fields_per_doc = [set(iter_fields(json.loads(doc), "")) for doc in docs]
    type_counts = Counter(field for fields in fields_per_doc for field in fields)
    path_counts = Counter(path for fields in fields_per_doc for path in dict(fields))
    lines = frame(spark, "doc string", [(doc,) for doc in [*docs, "[1]", '{"cut": 1']])
    assert_rows(
        profile_document_fields(lines),
        [
            (path, type_name, count, len(docs) - path_counts[path])
            for (path, type_name), count in type_counts.items()
        ],
    )
