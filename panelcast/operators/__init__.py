"""DataFrame operators: panel scans, earnings features, model, forecasts, views and audits."""
