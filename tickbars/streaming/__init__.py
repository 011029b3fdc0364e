"""Structured Streaming jobs: bars from the message log and from watched tick folders.

Every query writes to a checkpointed sink, so a stop and restart neither
repeats nor loses rows. Bars use an event-time watermark and append mode: a
bar is written once, when the watermark passes its end.
"""
