"""Tests for the warehouse."""
