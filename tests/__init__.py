"""Tests for the courtside library."""
