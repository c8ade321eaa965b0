"""Readers and writers: datasets, stored tables, the raw zone, the REST API and databases."""
