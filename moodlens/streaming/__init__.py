"""Structured Streaming jobs over the post topic: the same decode, scoring and
alert operators as the batch jobs, run micro-batch by micro-batch with
checkpointed progress and idempotent sinks."""
