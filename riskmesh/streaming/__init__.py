"""riskmesh streaming."""
