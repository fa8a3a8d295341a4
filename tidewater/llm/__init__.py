"""Operators that turn raw text and vectors into training data."""
