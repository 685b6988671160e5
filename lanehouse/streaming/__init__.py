"""Structured Streaming versions of the ingest path: landed pages and payloads processed as they
arrive, with checkpointed progress so a stopped stream resumes where it left off."""
