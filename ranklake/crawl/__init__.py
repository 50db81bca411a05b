"""Resolve category requests and extract listing records from captured pages."""
