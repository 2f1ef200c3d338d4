"""Fleet health and data quality: alerts, audits, freshness and sensor quality."""
