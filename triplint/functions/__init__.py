"""Column expressions. All are built from native Spark functions and are safe under ANSI mode."""
