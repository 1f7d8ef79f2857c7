"""Readers: stored tables, envelope streams, JSON-lines exports and the ledger."""
