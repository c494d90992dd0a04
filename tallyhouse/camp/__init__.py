"""Reports and checks for running the summer camp."""
