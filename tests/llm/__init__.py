"""Tests for the corpus operators. All texts, pages, addresses, numbers and credentials in them are synthetic."""
