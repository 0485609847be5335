"""Readers and writers: table scans, the rule catalog, issue-search pages and the ledger store."""
