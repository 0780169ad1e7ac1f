"""Test suite for heliovine."""
