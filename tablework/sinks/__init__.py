"""Writers that publish their output atomically and never delete data."""
