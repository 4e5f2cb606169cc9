"""Lazy DataFrame -> DataFrame transformations; none of them runs a Spark action."""
