"""Ingestion of upload requests and landed JSON files into the append-only bronze tables."""
