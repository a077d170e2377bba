"""Tests for repair, deduplication and quarantine, using synthetic reviews with deliberate errors."""

from ratingmill.plans import cleaning
from ratingmill.run_time import to_epoch
from ratingmill.sources.dataset import read_reviews
from ratingmill.sources.tables import Table
from tests.builders import make_reviews
from tests.comparison import assert_rows, assert_same_frames

JULY_4 = to_epoch("2023-07-04")


def test_union_of_clean_and_quarantined_reviews_equals_input(
    spark, awkward_dir, tmp_path
):
    reviews = read_reviews(spark, awkward_dir)
    clean, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    cleaning.quarantine_invalid_reviews(reviews, clean, quarantine)
    assert_same_frames(clean.read().union(quarantine.read().drop("reasons")), reviews)


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduplicated_df = cleaning.deduplicate_reviews(
        read_reviews(spark, awkward_dir)
    ).drop("copies")
    assert_same_frames(
        cleaning.deduplicate_reviews(deduplicated_df)
        .filter("copies = 1")
        .drop("copies"),
        deduplicated_df,
    )


def test_asin_is_repaired_only_when_normalised_value_exists_in_other_reviews(spark):
    expected_repairs = dict.fromkeys(
        ["42", " 0000000042\t", "０000000042"], "0000000042"
    )
    expected_repairs |= dict.fromkeys(
        ["b00000000x", "Ｂ00000000ｘ", "B0000 0000X"], "B00000000X"
    )
    unchanged_keys = [
        "0000000042",
        "B00000000X",
        "00000000042",
        "43",
        "c00000000x",
        " ",
        None,
    ]
    reviews = make_reviews(
        spark, [{"asin": key} for key in [*expected_repairs, *unchanged_keys]]
    )
    assert_rows(
        cleaning.repair(reviews).select("asin", "repairs"),
        [(key, "key") for key in expected_repairs.values()]
        + [(key, "") for key in unchanged_keys],
    )


def test_only_invalid_timestamps_are_repaired(spark):
    cases = {
        (JULY_4 + 5, "01 1, 2020"): (JULY_4 + 5, ""),
        (JULY_4 * 1000 + 5999, "01 1, 2020"): (JULY_4 + 5, "milliseconds"),
        (None, "07 4, 2023"): (JULY_4, "written_date"),
        (0, "2023-07-04"): (JULY_4, "written_date"),
        (-(2**63), "2023-07-04"): (JULY_4, "written_date"),
        (0, "01 1, 1970"): (0, ""),
        (None, "yesterday"): (None, ""),
    }
    rows = [
        {"unixReviewTime": timestamp, "reviewTime": date_text}
        for timestamp, date_text in cases
    ]
    repaired_df = cleaning.repair(make_reviews(spark, rows))
    assert_rows(repaired_df.select("unixReviewTime", "repairs"), cases.values())


def test_repaired_review_is_deduplicated_against_valid_copy(spark, tmp_path):
    rows = [
        {"asin": "P", "unixReviewTime": JULY_4},
        {"asin": "p", "unixReviewTime": JULY_4 * 1000},
        {"asin": "P", "unixReviewTime": None},
    ]
    clean, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    cleaning.clean_reviews(make_reviews(spark, rows), clean, quarantine)
    assert_rows(clean.read().select("_id", "asin", "copies"), [("0", "P", 2)])
    assert_rows(quarantine.read().select("_id", "reasons"), [("2", "missing_time")])
