"""Building blocks that know nothing about supply chains and stay distributed on skewed data."""
