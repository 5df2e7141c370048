"""End-to-end batch jobs for a store: full refresh, incremental load and publishing."""
