"""Readers for the raw text inputs and writers for the text reports."""
