"""Models trained on the service's historical data with Spark ML and Spark aggregations."""
