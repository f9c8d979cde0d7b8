"""Load jobs for the star schema and its supporting tables."""
