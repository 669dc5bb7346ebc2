"""Batch jobs that load, merge and publish data in a lake. Each is safe to rerun after an interruption."""
