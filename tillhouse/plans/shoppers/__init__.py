"""Descriptive statistics of shoppers and invoices."""
