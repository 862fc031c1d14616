"""airstream: air-quality telemetry analytics on Spark.

One set of DataFrame operators, shared by batch jobs and Structured
Streaming, turns raw sensor traffic (bus records carrying bridge
envelopes, flat JSON topic messages, polled register frames) into scored
readings, per-location minute averages, time-series points, breach logs
and throttled alert digests.
"""

from airstream.config import AqiConfig, DEFAULT_CONFIG

__all__ = ["AqiConfig", "DEFAULT_CONFIG"]
__version__ = "0.1.0"
