"""End-to-end jobs: each reads the plant tables from a data folder and returns a DataFrame."""
