"""Spark jobs for order extracts, web access logs and course submission records."""
