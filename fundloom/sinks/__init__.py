"""Writers that publish output atomically and are safe to retry after an interruption."""
