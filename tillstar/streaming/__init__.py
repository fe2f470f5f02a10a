"""Streaming jobs that update tables incrementally as rows or files arrive.

Late data is never dropped, and results are independent of micro-batch boundaries and restarts.
"""
