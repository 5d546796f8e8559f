"""Structured Streaming versions of the jobs.

Every stream reads a folder of immutable files with an explicit schema and a
checkpoint, so a stop and restart resumes after the last committed batch.
Sinks written from ``foreachBatch`` put each micro-batch in a folder keyed by
its batch id and overwrite it, so a replayed batch replaces its own output
instead of adding to it. Aggregates carry no watermark: a late row always
counts, as it does in the batch jobs.
"""
