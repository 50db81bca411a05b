"""Loaders that ingest files from export folders into snapshots and tables."""
