"""Building blocks for query plans that handle data skew."""
