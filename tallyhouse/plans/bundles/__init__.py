"""Product bundles: products composed of other products, nested to any depth."""
