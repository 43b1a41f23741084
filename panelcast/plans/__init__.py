"""Composed jobs: the daily refresh and ready-to-run queries over a data folder."""
