"""DataFrame-to-DataFrame building blocks and MLlib estimators."""
