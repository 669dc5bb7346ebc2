"""Structured Streaming jobs that incrementally update lake tables as files arrive.

Each job checkpoints to the lake and writes idempotently, so micro-batch boundaries and restarts don't affect results.
"""
