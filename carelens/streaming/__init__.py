"""Streaming jobs that keep the store and a few live tables up to date as files arrive.

Bounded state (one row per hospital or per Friday) is kept in Spark's state store. Late data is
never dropped, so the state of the other jobs grows with the history. That state is stored in
Parquet tables alongside their output, and each micro-batch reads only the weeks it affects.
"""
