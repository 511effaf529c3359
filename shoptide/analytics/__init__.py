"""Reports on customers, products, traffic and data quality."""
