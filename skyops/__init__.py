"""skyops: airline operations analytics on Spark DataFrames.

Loads fleets, crews, routes, flights and tickets; validates and applies whole
batches of change requests; reports where flights and people are; audits keys
and constraints; and reconciles large captures of expected and actual results.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
