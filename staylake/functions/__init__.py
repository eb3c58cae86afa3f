"""Column functions: parsing source text into typed values and cleaning names."""
