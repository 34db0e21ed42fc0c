"""Structured Streaming jobs that update results incrementally as rows and files arrive.

Each job provides a class that can consume any stream and a convenience function that replays a stored table
through it. All state is persisted in the job's directory, so a new instance resumes where the last one stopped.
"""
