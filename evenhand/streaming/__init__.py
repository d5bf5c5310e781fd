"""Structured Streaming jobs that incrementally update audits, histories, scores and mixtures.

Each job is a ``DataStreamWriter`` that checkpoints under the job's directory and is started by
:mod:`evenhand.streaming.runner`. Restarting a job with the same directory resumes from its checkpoint.
"""
