"""Delimited feed layouts, and the jobs and reports built on them."""
