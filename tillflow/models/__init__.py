"""Models trained on purchases: imputation, forecasting, client scoring and recommendations."""
