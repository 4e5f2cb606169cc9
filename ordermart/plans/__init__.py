"""Jobs: read the feed tables, write the layers, and return results as DataFrames."""
