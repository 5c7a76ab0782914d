"""Tests for the tillhouse library."""
