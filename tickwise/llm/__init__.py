"""Operators that turn crawled text into training data: archives, deduplication, filters, tokens and packing."""
