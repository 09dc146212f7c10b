"""Statistical models, fitted and applied on Spark."""
