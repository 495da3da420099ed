"""Column expressions used by the operators. All are built-in Spark SQL functions (JVM side,
whole-stage codegen); none calls back into Python."""
