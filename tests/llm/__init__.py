"""Tests for the corpus operators. All texts, addresses and credentials are synthetic."""
