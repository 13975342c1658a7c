"""Column expressions built only from Spark built-ins (text splitting, numbers, lenient dates)."""
