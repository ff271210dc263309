"""Readers for databases, text files, delimited files and workbooks."""
