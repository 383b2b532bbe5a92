"""Batch enforcement of schema constraints: audits, validated loads and cascading deletes."""
