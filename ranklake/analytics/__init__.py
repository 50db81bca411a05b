"""Analytics on the listing history: ranks, prices, product names and relationships between lists."""
