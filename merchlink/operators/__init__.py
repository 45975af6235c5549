"""DataFrame -> DataFrame operators that compose with ``DataFrame.transform``."""
