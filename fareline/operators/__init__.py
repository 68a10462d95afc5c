"""DataFrame operators: quality rules, KPI aggregation, views, anomalies, time series, forecasts."""
