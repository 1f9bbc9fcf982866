"""pdulens: SMS gateway (SMPP) traffic analytics on Spark.

Captured packets, broker topics and the stored transaction table are turned
into typed DataFrames, paired into request/response transactions, reported on
and alerted on.  Every operator is a function from DataFrames to a DataFrame,
so batch jobs and Structured Streaming queries share the same plans.
"""

__all__ = ["session", "schemas"]
