"""Text preprocessing for language model training. No other part of the library imports this package."""
