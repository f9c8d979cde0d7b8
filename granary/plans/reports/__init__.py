"""Business and operations reports."""
