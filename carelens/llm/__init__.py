"""Operators that turn a web crawl into training data for language models.

Nothing else in carelens imports this package. Every operator selects its required columns
before adding new ones, so extra input columns never cause name collisions.
"""
