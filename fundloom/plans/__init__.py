"""Extract and load job definitions, and the functions that run them."""
