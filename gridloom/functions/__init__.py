"""Column expressions. All are made of built-in functions and run inside the JVM."""
