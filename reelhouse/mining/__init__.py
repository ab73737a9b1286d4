"""Data mining on the catalogue: duplicate detection, network analysis, pattern mining and imputation."""
