"""Streaming jobs that write to table sets with exactly-once semantics across restarts."""
