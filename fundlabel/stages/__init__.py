"""The labelling model as ``pyspark.ml`` stages that can be tuned, persisted and combined with other stages."""
