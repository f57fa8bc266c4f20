"""Models trained on readings: forecasts, imputation, climate clustering and per-station fits."""
