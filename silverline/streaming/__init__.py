"""Structured Streaming: decoding message streams, incremental appends with
checkpoints, change streams of append-only tables and running aggregates."""
