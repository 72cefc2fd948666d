"""DataFrame -> DataFrame operators over telemetry rows."""
