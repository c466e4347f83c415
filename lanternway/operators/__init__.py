"""General-purpose DataFrame operators that stay correct and balanced under heavy key skew."""
