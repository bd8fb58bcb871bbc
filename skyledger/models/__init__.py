"""Models trained on telemetry: failure risk, forecasting, link quality, clustering and anomaly detection."""
