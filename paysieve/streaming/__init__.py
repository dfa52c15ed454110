"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs use no watermarks, so late data is never dropped. Final results match the batch logic
regardless of arrival order, micro-batch boundaries or restarts.
"""
