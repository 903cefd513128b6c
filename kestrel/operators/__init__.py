"""Domain-free DataFrame operators. Each takes and returns DataFrames and chains with ``df.transform``."""
