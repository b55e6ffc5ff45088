"""Column expressions. All run inside the JVM except Unicode normalisation."""
