"""Jobs that read from and write to a relational database."""
