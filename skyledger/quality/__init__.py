"""Data quality checks and audits for deliveries, the airport list and the published layers."""
