"""DataFrame -> DataFrame operators of the three pipelines."""
