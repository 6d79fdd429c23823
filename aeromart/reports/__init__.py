"""Reports over the star schema. Each takes a stored warehouse or a star schema derived from the source."""
