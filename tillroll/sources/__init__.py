"""Inputs and outputs: export files, published tables, JSON records, JDBC."""
