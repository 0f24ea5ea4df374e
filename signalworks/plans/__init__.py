"""Domain jobs: calls, web logs, access logs, posts, products, keyword search, keyed store, grids."""
