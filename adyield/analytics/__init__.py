"""Reports on ads, audiences, budgets and data quality."""
