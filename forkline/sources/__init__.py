"""Readers for the relational snapshots, the outbox and the document change feeds."""

from forkline.sources.tables import Sources, read_source, read_documents_json, read_jdbc_table

__all__ = ["Sources", "read_source", "read_documents_json", "read_jdbc_table"]
