"""Models that predict next month's standardized return: linear models fit from aggregated moments, and MLlib trees."""
