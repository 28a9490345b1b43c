"""martkit: a Spark-native dimensional data mart for retail order feeds.

Raw customer, product and order feeds are landed as idempotent partitions
(bronze), conformed and de-duplicated (silver), and assembled into a star
schema with type-2 slowly changing dimensions (gold).  Analytics, profiling
and data-quality checks are plain DataFrame -> DataFrame operators built from
Spark SQL built-ins, so Catalyst plans and distributes all of the work.

Sub-packages:

* ``functions``  -- column expressions: parsing, trimming, keys, calendar.
* ``sources``    -- feed readers and table writers (partition overwrite,
                    atomic publish of rebuilt tables).
* ``operators``  -- conform, history (SCD2), star, analytics, profiling and
                    quality operators over DataFrames.
* ``plans``      -- the retail model wired end to end: one function per
                    report or job, taking a session and a feed folder.
* ``streaming``  -- Structured Streaming versions of order ingestion and
                    cleaning.
"""

__version__ = "0.1.0"
