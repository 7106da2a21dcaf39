"""Column-level building blocks shared by the operators (all JVM-side built-ins)."""
