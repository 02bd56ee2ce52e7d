"""Model fitting and tuning. Rows stay on the executors; only parameters and bounded-size aggregates are collected."""
