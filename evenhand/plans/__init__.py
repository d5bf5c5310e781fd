"""Scalable query patterns: size-checked joins, partitioned windows and multi-pass execution."""
