"""Tests for the shelfwise package."""
