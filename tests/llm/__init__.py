"""Tests for the training data operators. All texts, pages, names and numbers are synthetic."""
