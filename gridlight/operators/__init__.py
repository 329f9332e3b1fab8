"""Table operators: joins, column selection, stamping and inequality measures."""
