"""Dog vs. cat classification of short audio clips: decoding, signal preprocessing, and a tuned neural classifier."""
