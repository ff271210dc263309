"""Array kernels that tasks run on a single batch or bucket. Spark handles partitioning and shuffles between them."""
