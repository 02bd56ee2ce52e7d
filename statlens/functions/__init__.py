"""Row-level column expressions. Nothing in this package triggers a shuffle."""
