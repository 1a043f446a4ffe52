import os

# Spark already uses every core, so extra NumPy (OpenBLAS) threads only cause contention.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
