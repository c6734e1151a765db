"""Models for market basket analysis, segmentation, risk, forecasting and anomaly detection."""
