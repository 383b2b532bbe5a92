"""On-hand stock jobs: availability, aging, valuation and stock-takes."""
