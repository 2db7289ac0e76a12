"""Structured Streaming jobs: the same operators run on each micro-batch.

Live jobs read a message stream (Kafka, or files for replays), parse and
validate each micro-batch once, and hand it to handlers that keep their
state in per-batch folders under a shared state root. A batch overwrites its
own folders, so a batch replayed after a failure writes the same result
once.
"""
