"""Cost of goods sold and inventory valuation."""
