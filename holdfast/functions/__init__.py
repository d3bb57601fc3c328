"""Column expressions and business rules, written as Spark SQL strings.

SQL strings keep formulas readable, and building a wide plan takes one JVM call per column instead
of one per operator. `sql.aliased_columns` converts the strings to columns.
"""
