"""Chart analytics on Spark.

Daily music charts (songs per day, country and chart, with streams) answered
with the DataFrame API: loaders for Parquet and raw CSV deliveries, ranking
and join operators, the chart questions and their variants, data-quality
reports, delivery ingestion (batch and streaming) and exports.

Every job is a function from DataFrames to a lazy DataFrame; the ``jobs``
module adds the loading and saving around them.
"""

__version__ = "0.1.0"
