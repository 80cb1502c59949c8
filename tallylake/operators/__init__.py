"""Shared DataFrame operations. All are skew-safe: none sends a hot key to a single task."""
