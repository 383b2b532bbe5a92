"""Detection, ranking, pagination and tracking of low-stock alerts."""
