"""Batch jobs. Each takes a session and locations, writes its outputs, and can safely be run again."""
