"""strandline: text statistics, k-mer streams and table cleaning on Spark.

The library is a set of ``Column -> Column`` functions (``strandline.functions``),
``DataFrame -> DataFrame`` operators (``strandline.operators``), readers and writers
(``strandline.sources``), Structured Streaming jobs (``strandline.streaming``) and
end-to-end jobs and named queries (``strandline.plans``).  Every heavy step is a
Spark plan: the driver only sees per-column statistics, counters and previews.
"""

__version__ = "0.1.0"
