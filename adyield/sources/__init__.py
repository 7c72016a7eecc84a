"""Readers and writers for input tables, CSV exports, snapshots and incrementally updated tables."""
