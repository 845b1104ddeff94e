"""Tests for the scoreframe library."""
