"""The crash data warehouse: table definitions, cleaning rules and load logic."""
