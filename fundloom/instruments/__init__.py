"""Data quality checks for the instrument master data that the fund extracts depend on."""
