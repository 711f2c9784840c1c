"""Jobs and marts composed from the operators."""
