"""riskmesh plans."""
