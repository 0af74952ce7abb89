"""Passenger survival analysis: profiling, feature engineering, model selection and prediction."""
