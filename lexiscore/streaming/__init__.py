"""Streaming scorers and the file-by-file upsert store for current reviews."""
