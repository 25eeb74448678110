"""Tests for the gridhouse package."""
