"""Statistical models of daily temperatures.

Spark reduces the data to what each model needs: sums of products, or a single city's time series,
whose size is bounded by the date range. Only the reduced data is passed to NumPy.
"""
