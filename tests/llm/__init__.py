"""Tests for the operators that preprocess LLM training text."""
