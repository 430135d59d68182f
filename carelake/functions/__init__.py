"""Column expressions shared by the cleaning, modelling and reporting jobs."""
