"""Column expressions using built-in Spark functions, and small kernels run in Python workers."""
