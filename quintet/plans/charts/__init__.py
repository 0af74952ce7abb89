"""Bar chart data for reports across domains."""
