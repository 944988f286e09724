"""Readers and writers for dumps, blacklists, reports and table snapshots."""
