"""Data marts for securities, share unlocks and officers."""
