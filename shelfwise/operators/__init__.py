"""Reusable table operators: quarantine, deduplication, version repair and point-in-time joins."""
