"""Tests for the tunelake library."""
