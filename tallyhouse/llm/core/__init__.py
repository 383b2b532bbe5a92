"""Shared utilities for corpus operators: blocks, hashing, lookups, set joins and network flows."""
