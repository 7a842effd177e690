"""Pure scalar and aggregate column expressions, evaluated in the JVM."""
