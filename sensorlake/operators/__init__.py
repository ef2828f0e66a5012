"""DataFrame -> DataFrame operators of the sensor job."""
