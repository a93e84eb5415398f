"""Readers for topics, stored API responses, dump lines, the review corpus and named tables."""
