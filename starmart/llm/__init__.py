"""Prepare text for training language models: filter, deduplicate, tokenise, format and shard."""
