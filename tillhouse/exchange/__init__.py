"""Share tables with external consumers through SQL access, relational databases and file exports."""
