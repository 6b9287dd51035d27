"""Structured Streaming versions of the incremental jobs.

Each job reads its input as a file stream, keeps its state in the
checkpoint (so a restart resumes where it stopped) and writes to an
exactly-once file sink. ``trigger(availableNow=True)`` drains what is there
and stops, which is how the hourly and daily schedules run them.
"""
