"""PySpark jobs for multi-tenant, multi-warehouse inventory data."""
