"""Orders, order lines and stock."""
