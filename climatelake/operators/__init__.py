"""DataFrame operators: ``DataFrame -> DataFrame`` transforms composed with ``transform``."""
