"""An incremental warehouse for EVM chain data, built from ordinary Spark jobs."""

__version__ = "0.1.0"
