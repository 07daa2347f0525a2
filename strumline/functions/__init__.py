"""Column expressions: every helper returns a ``pyspark.sql.Column`` that runs in the JVM."""
