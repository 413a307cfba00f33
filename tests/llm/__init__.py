"""Tests for the corpus operators. All texts, addresses and pages are synthetic."""
