"""Substring deduplication: remove spans seen in earlier documents, using a compacted De Bruijn graph of word k-mers."""
