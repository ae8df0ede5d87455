"""End-to-end jobs that chain the operators and land their results."""
