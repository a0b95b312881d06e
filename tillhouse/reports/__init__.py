"""Reports on sales, customers, products and payments."""
