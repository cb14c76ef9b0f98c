"""Column expressions: publication columns, XML field rules and name cleaning."""
