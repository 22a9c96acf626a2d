"""DataFrame operators of the pricing pipeline."""
