"""Structured Streaming versions of the jobs, with checkpointed state and exactly-once sinks."""
