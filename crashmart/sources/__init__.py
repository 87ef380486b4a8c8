"""Readers and writers: raw inputs, spreadsheets, CSV, GeoJSON, databases and job outputs."""
