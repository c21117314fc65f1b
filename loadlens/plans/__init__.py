"""Named jobs: each reads the landed tables under a data folder and returns a DataFrame."""
