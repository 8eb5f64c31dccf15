"""tideline: ELT and analytics jobs for Apache Spark.

The package turns landed files and raw feed tables into typed tables, flattens
nested documents, converts multi-currency sales, builds star schemas, keeps
tables current with Structured Streaming and answers ranking, period-over-period,
streak and hierarchy questions.  Every job is a plain function over DataFrames;
the query entry points take ``(spark, source_dir)`` and return a DataFrame.
"""

__all__ = ["workspace"]
