"""Pipelines built from the operators: income, contact, crime, joins, audits."""
