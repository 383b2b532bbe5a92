"""Detection of duplicate and stale catalog records that no declared constraint catches."""
