"""DataFrame -> DataFrame building blocks that compose with ``DataFrame.transform``."""
