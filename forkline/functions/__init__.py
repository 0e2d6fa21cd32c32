"""Column functions: document JSON, outbox payloads, calendar parts and money arithmetic."""
