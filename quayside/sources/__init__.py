"""Readers: the landing area's tables, upload notices, the landing store and
its file bytes, job requests, and the CSV record parser."""
