"""Structured Streaming versions of ingestion, running counts, latest status and de-duplication.

Every stream keeps its progress in a checkpoint folder under the session's
shared folder, so a stopped job resumes where it left off: file sinks commit
each micro-batch exactly once, and ``foreachBatch`` sinks rewrite whole, batch-
keyed outputs so a replayed batch leaves the same tables.
"""
