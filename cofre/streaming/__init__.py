"""Structured Streaming jobs that keep warehouse tables current as files arrive.

Data may arrive arbitrarily late, so no job uses a watermark. Spark's state store holds only state
bounded by the result size; state that grows with the input is kept in Parquet tables. Results are
independent of delivery order, redeliveries, batch sizes and restarts.
"""
