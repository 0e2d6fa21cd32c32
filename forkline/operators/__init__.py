"""Reusable table operators: latest-per-key, versioning, point-in-time joins, merges and cursors."""
