"""Reports built on the star schema: sales, customers, stock, operations and web."""
