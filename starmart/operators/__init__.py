"""Reusable, domain-agnostic DataFrame operators parameterised by column name."""
