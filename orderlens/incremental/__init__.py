"""Incremental maintenance of stored orders and their derived views from a change feed."""
