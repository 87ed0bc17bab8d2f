"""Test suite for fundloom."""
