"""Byte-level BPE encoding and decoding of a table of texts."""
