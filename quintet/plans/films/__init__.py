"""Genre statistics and film recommendations from a log of star ratings."""
