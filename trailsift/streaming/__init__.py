"""Structured Streaming jobs that keep stored results up to date as raw files arrive.

Late-arriving data is always processed, so streams have no watermark and state never expires.
"""
