"""Positions, assets under management and portfolio analytics, computed across all funds at once."""
