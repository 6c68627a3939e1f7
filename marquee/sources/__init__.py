"""Readers and writers: the raw catalogue, the normalized tables and the JSON document store."""
