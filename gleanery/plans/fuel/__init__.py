"""Load and analyze retail and wholesale fuel prices, in cents per litre."""
