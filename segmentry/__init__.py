"""Customer audience segmentation on Spark.

From customer profiles, product events, campaign interactions and consent
records, the library computes rolling engagement metrics, assigns marketing
segments, persists the results to tables, runs data quality checks and exports
audiences for activation.
"""

__version__ = "0.1.0"
