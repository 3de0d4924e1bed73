"""Operators that turn raw web text, pages and vectors into training data for language models."""
