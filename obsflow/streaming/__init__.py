"""Structured Streaming: topic and folder sources, the ingest, sinks, bounded runs and jobs."""
