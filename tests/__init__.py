"""Tests for the library. All names, emails and malformed lines in the test data are synthetic."""
