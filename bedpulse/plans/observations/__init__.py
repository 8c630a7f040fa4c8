"""Layout, maintenance and common views of the observation table, by far the largest table."""
