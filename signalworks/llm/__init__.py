"""Preparing text for training language models: filters, near duplicates, tokens and formats."""
