"""Shared column expressions for business rules and type conversions."""
