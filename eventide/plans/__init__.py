"""Report jobs composed from the operators, one module per subject area."""
