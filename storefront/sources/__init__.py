"""Reading and writing: log tables, delivered CSV files, report folders, the typed log."""
