"""Read-only reports on products, reviewers and data quality."""
