"""Structured Streaming jobs.

Both jobs keep their progress in a checkpoint folder, so a stopped query
resumes where it left off: no input is lost and none is counted twice.  In
tests the sources are folders of files; in production the same functions take
a Kafka or file stream built by the caller.
"""
