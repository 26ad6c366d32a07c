"""End-to-end jobs composed from the operators, and the versioned table store they write."""
