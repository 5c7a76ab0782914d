"""Tests for the text processing operators."""
