"""Prediction, recommendation, clustering and scoring models trained on reviews."""

# MLlib solvers require an iteration limit. This one leaves tolerance as the only stop criterion.
UNLIMITED_ITERATIONS = 2**31 - 1
