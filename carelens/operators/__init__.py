"""Domain-agnostic distributed DataFrame operators."""
