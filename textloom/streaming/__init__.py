"""Structured Streaming versions of the running counts and reports.

Every stream keeps its progress and aggregation state in a state folder
(the query's checkpoint location), so a stopped stream restarted with the
same folder resumes without losing or repeating input.  Results go to an
updatable result table: each micro-batch writes the rows it changed into
its own ``batch=<id>`` folder (a replayed batch adds an identical attempt
rather than deleting anything), and a reader takes the newest row per key.
"""
