"""Models fitted on historical data: demand, risk, delivery times and categories."""
