"""Readers for the feed, paged API responses, run history and published tables."""
