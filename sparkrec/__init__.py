"""sparkrec: a batch collaborative-filtering recommender built on Spark.

Raw review records become integer-coded ratings, an alternating least squares
model is tuned against held-out RMSE, and the best-scoring businesses for every
user (and users for every business) are written back with their original ids.

Sub-packages:

* ``sources``   -- reading the review tables, JSON payloads, model storage, sinks
* ``functions`` -- column expressions: strict coercion, split hashing, list packing
* ``operators`` -- DataFrame-to-DataFrame steps: dictionaries, joins, ALS, top-k
* ``plans``     -- end-to-end jobs and the named queries built from them
* ``streaming`` -- the review feed as a Structured Streaming pipeline
"""

__version__ = "0.2.0"
