"""The staging views and the dimension, fact and KPI tables built from the raw layer."""
