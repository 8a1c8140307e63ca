"""vodlake: a Spark-native daily ETL and analytics library for video-on-demand playback logs.

The raw inputs are play requests (manifests), chunk requests (segments), the title
catalog, the object store of XML metadata documents and the channel routing table.
Every operator is a function from DataFrames to DataFrames; storage sits at the edges
(``vodlake.sources`` and ``vodlake.plans.store``).
"""

__version__ = "0.1.0"
