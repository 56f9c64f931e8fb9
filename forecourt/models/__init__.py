"""Statistical models for price, liquidity, missing value imputation and anomaly detection."""
