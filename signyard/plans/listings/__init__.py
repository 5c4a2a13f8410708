"""Build marketplace listings from inventory: category, address and generated text."""
