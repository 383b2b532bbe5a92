"""Bulk product onboarding, from raw JSON requests to stored products and receipts."""
