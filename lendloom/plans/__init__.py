"""Loan pipelines, composed from the generic operators and stages."""
