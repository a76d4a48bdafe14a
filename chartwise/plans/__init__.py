"""Chart jobs as functions from DataFrames to lazy DataFrames."""
