"""Tests for tallylake."""
