"""Models trained on the loaded data: window volume forecasting and industry classification."""
