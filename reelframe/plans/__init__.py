"""End-to-end jobs.  Each takes a session and the folder holding the tables.

* ``catalog`` - the segment query and relational reports over movies, ratings and users
* ``quality`` - data-quality reports and repeated lab samples
* ``ingest`` - per-line verdicts of the raw text drop and item-vector parsing
* ``approximate`` - sketch-based distinct counts, quantiles and heavy hitters
* ``classifiers`` - keyed-hash split, naive Bayes and decision-tree jobs
* ``clusters`` - k-means jobs over item vectors and rating vectors
* ``recommender`` - ridge half-steps, the factorisation and request scoring
* ``history`` - what was known before each rating, and the periods in which ratings held
* ``incremental`` - month-by-month merge of ratings into per-movie statistics
"""
