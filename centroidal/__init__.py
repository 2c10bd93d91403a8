"""Clustering large numeric datasets around centroids with Spark DataFrames.

The library cleans delimited landing records into feature vectors, draws
reproducible starting centres, runs Lloyd's k-means for one model or many in
shared distributed passes, and reports centres, memberships, errors and
convergence history as DataFrames.
"""

from centroidal.operators.kmeans import KMeansResult, kmeans_fit, kmeans_sweep

__all__ = ["KMeansResult", "kmeans_fit", "kmeans_sweep"]
