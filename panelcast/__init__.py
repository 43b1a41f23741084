"""Panel time-series analytics and forecasting on Spark."""
