"""Models trained on the sales tables: forecasting, propensity, clustering and recommendations."""
