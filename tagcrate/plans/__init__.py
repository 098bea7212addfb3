"""Domain-independent query patterns that handle data skew."""
