"""Assembled jobs: discovery, staging, merges, snapshots and the registered queries."""
