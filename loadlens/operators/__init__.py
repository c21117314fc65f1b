"""DataFrame -> DataFrame operators: staging, time series, mart, checks, measures."""
