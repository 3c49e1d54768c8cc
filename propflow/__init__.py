"""propflow: a Spark-native warehouse for property brokerage feeds.

Raw listing, transaction, agent and exchange-rate feeds are landed in
staging tables with lineage, cleansed into a star schema (property, agent,
location, currency and date dimensions around a sales fact) and published
as reporting marts.  Every step is a DataFrame plan; Python only builds
plans and writes small control files (table pointers and the load log).
"""

__version__ = "0.1.0"
