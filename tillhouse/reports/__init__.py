"""Dashboard tables on revenue, products, customers and logins."""
