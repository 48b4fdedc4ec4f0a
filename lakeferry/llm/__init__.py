"""Operators that turn raw pages, documents and conversations into language-model training data."""
