"""Service dependency graph and trace analysis."""
