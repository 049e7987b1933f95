"""Test suite for stampbook."""
