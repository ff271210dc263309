"""Jobs that maintain the product master. Each query works on its own copy of `goods`."""
