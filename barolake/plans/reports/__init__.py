"""Time series and spatial weather reports computed from the bronze readings."""
