"""Models built from shift history: behaviour patterns, forecasts, estimates and recommendations."""
