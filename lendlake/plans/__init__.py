"""Business logic as DataFrame transformations. These modules do not write output tables."""
