"""Schemas and constants for review data."""

# The three fields used in load calculations: product key, rating and epoch seconds.
RATING_FIELDS = ("asin", "overall", "unixReviewTime")

# The number of characters in a well-formed product key.
KEY_LENGTH = 10

# Fields excluded from snapshots. All other fields pass through.
EXCLUDED_FIELDS = ("_id", "summary", "verified", "reviewText", "reviewTime")

REVIEW_SCHEMA = (
    "_id string, asin string, overall double, unixReviewTime bigint, reviewTime string, "
    "verified boolean, summary string, reviewText string, reviewerID string, "
    "reviewerName string, vote string, "
    "style struct<platform: string, medium: string, edition: string>, image array<string>"
)
ARRIVAL_SCHEMA = f"{REVIEW_SCHEMA}, stored_at timestamp"
EDIT_SCHEMA = (
    "edit_id bigint, edited_at timestamp, edit_type string, _id string, "
    "asin string, overall double, unixReviewTime bigint"
)
DOCUMENT_LINE_SCHEMA = "line_id bigint, file_name string, doc string"
SNAPSHOT_FILE_SCHEMA = "file_id bigint, logical_date timestamp, body string"
LOOKUP_REQUEST_SCHEMA = "request_id bigint, asin string, as_of timestamp"
JOB_RUN_SCHEMA = (
    "run_id bigint, job_name string, run_type string, logical_date timestamp"
)

# The published table has one row per review. In column names, "note" means rating, except in
# latest_note and oldest_note, which hold the product's latest and earliest review times.
PUBLISHED_SCHEMA = "game_id bigint, avg_note double, user_note bigint, latest_note bigint, oldest_note bigint"
PUBLISHED_COLUMNS = ("game_id", "avg_note", "user_note", "latest_note", "oldest_note")

# Top-k list size, reviews per preview and number of calendar months that count as recent.
LIST_LENGTH = 15
PREVIEW_LENGTH = 2
RECENT_MONTHS = 6

# The standard rating scale, enforced by the models but not by the loads.
LOWEST_RATING = 1
HIGHEST_RATING = 5
MIDDLE_RATING = 3.0
STARS = range(LOWEST_RATING, HIGHEST_RATING + 1)
