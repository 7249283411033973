"""Composite jobs: the article table, marts, serving queries, checks, runs."""
