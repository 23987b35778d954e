"""The pipeline: bronze, silver and gold layers, table maintenance, and reporting exports."""
