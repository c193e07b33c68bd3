"""Statistical models of prices and markets, fitted from distributed aggregates or with Spark ML."""
