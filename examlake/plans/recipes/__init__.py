"""Small example jobs that each apply one component to the tables; use them as templates."""
