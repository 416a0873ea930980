"""Test suite for reelstream."""
