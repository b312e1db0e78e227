"""DataFrame operators for customers, products, messages, orders and history."""
