"""Table readers, writers and schema handling."""
