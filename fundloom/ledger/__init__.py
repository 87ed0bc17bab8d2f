"""Reports and exports built on the fund transaction ledger."""
