"""DataFrame transformations for pricing, cleaning, scoring and handling data skew."""
