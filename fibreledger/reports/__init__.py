"""Business reports on the portfolio and the device fleet.

The functions take DataFrames, so portfolio-based reports can also run on a stored history table.
"""
