"""Generic DataFrame operators with no vendor or brand business logic."""
