"""Report rendering: Markdown and text documents, and chart datasets.

A document is an ordered DataFrame with ``line`` and ``is_data`` columns, so executors can write
documents of any length. ``is_data`` is false for titles, headings, prose and blank lines.
"""
