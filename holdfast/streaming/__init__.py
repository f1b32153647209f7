"""Restartable Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark, because late events must always be processed.
"""
