"""Models trained on orders: recommendations, segmentation, forecasting and anomaly detection."""
