"""Batch sinks: document delivery over HTTP and dead-letter files."""
