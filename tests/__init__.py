"""Tests for the kindred package."""
