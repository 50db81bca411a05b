"""Auditing and maintenance of a lake of per-minute snapshots, given as a table of ``file_path`` and ``content``."""
