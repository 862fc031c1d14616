"""Settings of the air-quality pipeline.

Every constant of the pipeline is a field of one frozen object so that a
job can be run with other weights, thresholds or intervals without code
changes. The defaults are the values the monitored deployment uses.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AqiConfig:
    # Index weights for PM2.5, PM10 and NO2, added in that order.
    w_pm2_5: float = 0.4
    w_pm10: float = 0.4
    w_no2: float = 0.2
    # A mean index strictly above `warn` is a breach; strictly above `danger` is danger.
    warn: float = 100.0
    danger: float = 150.0
    # Width of the aggregation bucket and of one replayed micro-batch, in seconds.
    minute_s: int = 60
    batch_s: int = 60
    # Least gap between two delivered digests, in seconds of batch clock.
    digest_interval_s: int = 900
    # Topic of the readings on the bus.
    readings_topic: str = "airquality_raw"
    # Subscription prefix of the per-location sensor topics.
    topic_prefix: str = "airquality/sensor/"
    device_prefix: str = "sensor_"
    # Time-series point naming.
    measurement: str = "aqi_by_location"
    unknown_location: str = "unknown"
    # Severity labels and row colours of the digest.
    warning_label: str = "warning"
    danger_label: str = "danger"
    warning_colour: str = "#ffcc80"
    danger_colour: str = "#ff6666"
    # Name the bridge gives every envelope.
    envelope_name: str = "mqtt_consumer"


DEFAULT_CONFIG = AqiConfig()
