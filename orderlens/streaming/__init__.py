"""Structured Streaming jobs that keep stored tables current and resume exactly where they stopped.

These jobs set no watermark because arbitrarily late data must still be processed. Their state
therefore grows with the number of keys and is stored off-heap in RocksDB.
"""
