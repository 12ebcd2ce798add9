"""Streaming: the scored-log source, stream sinks and the streaming jobs."""
