"""Readers, schemas and stored tables: feeds, result table, current tables, panel and model stores."""
