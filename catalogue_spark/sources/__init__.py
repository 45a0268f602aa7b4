"""Readers and writers of the crawl's tables and exported files."""
