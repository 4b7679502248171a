"""Batch jobs that write tables and reports. Each is safe to rerun after an interruption."""
