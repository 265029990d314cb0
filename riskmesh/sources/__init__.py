"""riskmesh sources."""
