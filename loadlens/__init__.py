"""loadlens: Spark-native analytics for regular-interval electricity feeds.

Two paginated JSON feeds of 15-minute readings (a load feed with forecast and
actual demand, and a generation feed with demand, solar and wind output) are
landed as text, typed and deduplicated into staged tables, checked for data
quality, and joined into an analysis table of forecast errors, renewable
generation and 15-minute demand ramps.  Report measures (MAE, MAPE, bias,
renewable share, correlation, peaks, ramps) are plain DataFrame functions that
work per series, per area, per day or per month.

Every function builds a lazy Spark plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
