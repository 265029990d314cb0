"""riskmesh operators."""
