"""Reusable DataFrame operators: column data tests, contract enforcement, one winner per key, size-checked broadcast."""
