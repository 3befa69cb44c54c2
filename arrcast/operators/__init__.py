"""General-purpose DataFrame operators that stay exact and distributed under data skew."""
