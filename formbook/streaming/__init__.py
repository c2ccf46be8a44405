"""Streaming jobs. Each returns a running query and resumes from its checkpoint on restart."""
