"""Native column expressions that turn scraped text into typed values.

Every function takes and returns :class:`pyspark.sql.Column` objects, so all cleaning runs inside
whole-stage code generation; none of them calls Python per row. Bad input gives NULL, never an error.
"""
