"""Graph jobs on artists linked by shared names or listening activity."""
