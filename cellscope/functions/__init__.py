"""Column expressions and Arrow UDFs: hashing, names, ranks and pixel transforms."""
