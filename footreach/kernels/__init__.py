"""NumPy kernels that run inside Spark tasks, on bounded chunks of partitioned, shuffled data."""
