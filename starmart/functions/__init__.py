"""Column expressions that use only Spark built-ins and do not depend on ANSI mode or time zone."""
