"""Analytics for explaining, tuning and investigating coordination flags.

Unless documented otherwise, functions take trades as returned by `typed_us_trades` or
`typed_fi_trades` and group them by filing or publication day.
"""
