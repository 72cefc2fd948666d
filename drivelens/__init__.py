"""drivelens: driving-simulator telemetry analytics and driver identification on Spark.

Every job is a DataFrame transformation over the telemetry tables (samples, recordings,
drivers, id_requests, channels). Recordings are rows of one DataFrame keyed by
``recording_id``; nothing is collected to the driver except schema-sized metadata and
model parameters.
"""

__all__ = ["schema", "session"]
