"""Read extracts and data deliveries, and publish tables and files."""
