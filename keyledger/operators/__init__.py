"""DataFrame operators of the route pipeline: ``DataFrame -> DataFrame``."""
