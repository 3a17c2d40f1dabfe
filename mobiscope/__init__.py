"""Mobile-network mobility analytics on Spark.

The package turns the four raw feeds of a mobile operator (cities, cell sites,
subscribers and connection events) into clean tables, places every cell site in
its city, builds hour-of-week activity profiles, segments them with k-means and
publishes the results as SQL tables.  Every step is a DataFrame transformation
so Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  column expressions: text parsing, event time, geometry, slots
* ``sources``    feed readers, landing-zone manifest, table sinks and catalog
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, spatial join,
                 profiles, latest-state merges, sequences, sketches)
* ``segments``   k-means training, scoring and model round trips
* ``plans``      end-to-end jobs and the named analytic queries
* ``streaming``  Structured Streaming landing and continuous event jobs
"""

__all__ = ["functions", "sources", "operators", "segments", "plans", "streaming"]
