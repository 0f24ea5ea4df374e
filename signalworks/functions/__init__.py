"""Column expressions shared by the jobs: durations, tokens, hashtags and log times.

All are compositions of Spark built-ins, so they stay inside generated code.
"""
