"""Tests for the text operators. All texts, addresses and credentials are synthetic."""
