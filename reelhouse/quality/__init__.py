"""Data quality at every layer: rule suites, their stored results, and audits of the warehouse."""
