"""Near-duplicate document clustering with MinHash LSH, odd sketches and exact verification."""
