"""txnguard: unsupervised anomaly scoring of payment transactions on Spark.

The library joins raw transaction and identity tables, cleans and narrows them,
derives calendar and category features, scales and reduces them, fits three
detectors (isolation forest, diagonal Gaussian mixture, autoencoder) as Spark
jobs, blends their scores and reports ranking metrics as DataFrames.

Subpackages:

* ``sources``   - reading and writing tables, landed CSV text, stages, weights and model state
* ``functions`` - column expressions (time features, numeric narrowing, score blends)
* ``operators`` - DataFrame operators (cleaning, encoders, scalers, PCA, ranking, detectors)
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)`` and returning a DataFrame
* ``streaming`` - Structured Streaming ingest, feature and scoring jobs
"""

__version__ = "0.1.0"
