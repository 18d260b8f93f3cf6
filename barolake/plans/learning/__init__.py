"""Models trained on the bronze readings: forecasting, imputation and climate clustering."""
