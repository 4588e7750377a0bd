"""Curated jobs composed from the operators: customer, order, payment and product loads and reports."""
