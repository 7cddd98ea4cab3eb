"""Column expressions that use only Spark built-in functions, so evaluation stays in the JVM.

The helpers take column names or SQL expressions as strings, so each expression needs a single Py4J call. Building
a 20-feature projection operator by operator needs thousands of calls and takes longer than running a small job.
"""
