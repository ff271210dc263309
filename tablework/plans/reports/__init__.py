"""Management reports on merchants, members and products."""
