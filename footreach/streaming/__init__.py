"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a stream and an output directory, which also holds its checkpoint. Restarting a job
with the same directory resumes from that checkpoint. Late and duplicate rows may arrive at any
time, so the jobs use no watermark. Replaying a micro-batch after a failure is idempotent.
"""
