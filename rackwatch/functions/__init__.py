"""Column expressions for timestamps, numbers, payloads and messages.

These helpers take and return Spark SQL strings, so a whole expression reaches Spark in one call.
Each `Column` operator costs a round trip, which adds up in jobs that build a plan per micro-batch.
"""
