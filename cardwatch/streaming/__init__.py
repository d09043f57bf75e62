"""Structured Streaming jobs: checkpointed, triggered runs that process what is new, then stop."""
