"""Structured Streaming jobs that process the raw tables incrementally as files arrive.

Files can arrive weeks late and late rows must not be dropped, so there are no watermarks.
Long-lived state is kept in each job's stored tables rather than in a state store, which would
grow without bound. Every job resumes from its checkpoint under `out_dir`.
"""
