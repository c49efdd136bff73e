"""End-to-end jobs: each reads the review tables from a folder and returns one result table."""
