"""Models trained on silver: forecasting, imputation, anomaly scoring and climate clustering."""
