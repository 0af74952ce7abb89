"""Sentiment analysis of short posts: text preprocessing, feature selection, model training and scoring."""
