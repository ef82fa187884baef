"""Readers that parse raw lines and single-record files into typed DataFrames."""
