"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join. Built-in functions only."""
