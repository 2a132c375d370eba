"""Column-level helpers: JSON members, local days and keyed ordering."""
