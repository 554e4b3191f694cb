"""Generic DataFrame operators, independent of any loan table schema."""
