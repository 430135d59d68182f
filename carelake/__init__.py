"""carelake: a Spark-native hospital-activity warehouse.

Raw database tables and CSV extracts are landed into a raw layer, cleaned and
pseudonymised into a silver layer, modelled as a partitioned star schema
(gold), and queried for activity, diagnosis, demographic and regional
indicators, with data-quality checks and catalog / database publishing.

Everything is expressed with the DataFrame API so that Catalyst plans the
work: filters and projections reach the Parquet scans, aggregations combine
map-side before shuffling, and only bounded lookup tables are broadcast.
"""

__version__ = "0.1.0"
