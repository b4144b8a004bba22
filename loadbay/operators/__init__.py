"""DataFrame operators that validate, compare and reshape loaded data."""
