"""Sales rates, summaries and market basket analysis."""
