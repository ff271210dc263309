"""Jobs that export data to users and downstream systems as CSV files, workbooks, scripts and folders."""
